"""Tests for tool call linking, ordering, validation and serialization. All conversations are synthetic."""

import json
import random
import re

import pytest
from pyspark.sql.functions import col, parse_json

from scanwise.llm.json_schema import conforms
from scanwise.llm.tool_calls import format_conversations
from tests.llm.support import with_conflicting_columns
from tests.support import make_df, collect_rows

TURN_SCHEMA = "conv_id long, turn long, role string, text string, tool_calls string, tool_call_id string"
TOOL_SCHEMAS = {
    "add": {
        "type": "object",
        "properties": {"a": {"type": "number"}},
        "required": ["a"],
    },
    "any": True,
}


def make_tool_call(call_id, *dependencies, **overrides):
    return {"id": call_id, "name": "any", "depends_on": list(dependencies)} | overrides


def make_tool_call_turn(conv_id, turn, *calls):
    return conv_id, turn, "assistant", None, json.dumps(calls), None


def result(conv_id, turn, call_id, text="done"):
    return conv_id, turn, "tool", text, None, call_id


def make_tool_exchange(conv_id, *calls):
    return [
        make_tool_call_turn(conv_id, 0, *calls),
        *(result(conv_id, 1, call["id"]) for call in calls),
    ]


_rng = random.Random(7)
DEPENDENCY_GRAPH = {
    f"c{n}": [f"c{k}" for k in range(n) if _rng.random() < 0.2] for n in range(25)
}

VALIDATION_CASES = {
    10: (make_tool_exchange(10, make_tool_call("x", name="nope")), ["unknown_tool"]),
    11: (
        make_tool_exchange(11, make_tool_call("x", name="add", arguments={"a": "1"})),
        ["invalid_arguments"],
    ),
    12: (
        make_tool_exchange(12, make_tool_call("x", arguments='{"a": ')),
        ["invalid_arguments"],
    ),
    13: (
        [make_tool_call_turn(13, 0, make_tool_call("x")), result(13, 1, "y")],
        ["orphan_result", "unanswered"],
    ),
    14: (
        make_tool_exchange(
            14, make_tool_call("x", "y"), make_tool_call("y", "x"), make_tool_call("z")
        ),
        ["dependency_cycle"],
    ),
    15: (
        [
            *make_tool_exchange(15, make_tool_call("x", "y")),
            make_tool_call_turn(15, 2, make_tool_call("y")),
            result(15, 3, "y"),
        ],
        ["unmet_dependency"],
    ),
    16: (
        [
            *make_tool_exchange(16, make_tool_call("x")),
            make_tool_call_turn(16, 2, make_tool_call("x")),
        ],
        ["duplicate_id"],
    ),
    17: (
        [*make_tool_exchange(17, make_tool_call("x")), result(17, 2, "x", "again")],
        ["duplicate_result"],
    ),
    18: (
        [result(18, 0, "x"), make_tool_call_turn(18, 1, make_tool_call("x"))],
        ["result_before_call"],
    ),
    19: ([(19, 0, None, "hm", "[{", None)], ["malformed_calls", "missing_role"]),
    20: (make_tool_exchange(20, make_tool_call(None)), ["orphan_result", "unanswered"]),
    21: (make_tool_exchange(21, make_tool_call("x")) * 2, []),
    22: (
        [(22, 0, "assistant", "", "[1, null]", None), make_tool_call_turn(22, 1)],
        ["unanswered", "unknown_tool"],
    ),
    None: (make_tool_exchange(None, make_tool_call("x")), []),
}
NESTED_CALL = {
    "id": "a",
    "function": {"name": "add", "arguments": '{"z": {"y": 1, "x": null}, "a": 2}'},
}
TURNS = [
    (1, None, "user", "é" * 200_000, None, None),
    (1, 0, "user", 'Say "1"\n', None, None),
    make_tool_call_turn(1, 1, make_tool_call("b", "a"), NESTED_CALL),
    result(1, 2, "b", "second"),
    (1, 3, "assistant", "Wait.", None, None),
    result(1, 4, "a", "first"),
    *make_tool_exchange(
        2,
        *_rng.sample(
            [
                make_tool_call(call_id, *deps)
                for call_id, deps in DEPENDENCY_GRAPH.items()
            ],
            len(DEPENDENCY_GRAPH),
        ),
    ),
    *((3, turn, "user", str(turn), None, None) for turn in (*range(250), 7)),
    *(turn for turns, _ in VALIDATION_CASES.values() for turn in turns),
]


@pytest.fixture(scope="module")
def records(at_scale):
    return format_conversations(
        with_conflicting_columns(make_df(at_scale, TURNS, TURN_SCHEMA).repartition(3)),
        TOOL_SCHEMAS,
        100,
    ).collect()


def get_messages(records, conv_id):
    parts = sorted(
        (record.part, record.json) for record in records if record.conv_id == conv_id
    )
    return [message for _, text in parts for message in json.loads(text)["messages"]]


def test_results_follow_their_calls(records):
    assert get_messages(records, 1) == [
        {"role": "user", "content": 'Say "1"\n'},
        {"role": "assistant", "content": ""},
        {
            "role": "tool_call",
            "id": "a",
            "name": "add",
            "arguments": {"a": 2, "z": {"x": None, "y": 1}},
        },
        {"role": "tool", "tool_call_id": "a", "name": "add", "content": "first"},
        {
            "role": "tool_call",
            "id": "b",
            "name": "any",
            "arguments": {},
            "depends_on": ["a"],
        },
        {"role": "tool", "tool_call_id": "b", "name": "any", "content": "second"},
        {"role": "assistant", "content": "Wait."},
        {"role": "user", "content": "é" * 200_000},
    ]


def test_output_json_is_canonical(records):
    for record in records:
        assert record.json == json.dumps(
            json.loads(record.json), sort_keys=True, separators=",:", ensure_ascii=False
        )


def test_calls_are_topologically_sorted(records):
    call_order = [
        message["id"]
        for message in get_messages(records, 2)
        if message["role"] == "tool_call"
    ]
    assert sorted(call_order) == sorted(DEPENDENCY_GRAPH)
    assert all(
        call_order.index(dep) < call_order.index(call_id)
        for call_id, deps in DEPENDENCY_GRAPH.items()
        for dep in deps
    )


def test_reports_validation_errors(records):
    expected = {
        conv_id: errors for conv_id, (_, errors) in VALIDATION_CASES.items()
    } | {1: [], 2: [], 3: []}
    assert {record.conv_id: record.problems for record in records} == expected
    assert [
        message["id"] for message in get_messages(records, 14) if "id" in message
    ] == ["z", "x", "y"]
    assert len(get_messages(records, 21)) == 3


def test_splits_long_conversations_into_parts(records):
    assert sorted((r.part, r.n_messages) for r in records if r.conv_id == 3) == [
        (0, 100),
        (1, 100),
        (2, 50),
    ]
    assert [message["content"] for message in get_messages(records, 3)] == [
        str(turn) for turn in range(250)
    ]


def test_plain_conversations_require_no_tool_columns_or_python_udfs(spark):
    turns_df = make_df(
        spark,
        [(1, 0, "user", "Hi")],
        "conv_id long, turn long, role string, text string",
    )
    formatted_df = format_conversations(turns_df, {})
    assert collect_rows(formatted_df) == [
        (1, 0, 1, [], '{"messages":[{"content":"Hi","role":"user"}]}')
    ]
    assert not re.search(
        "Python|InArrow", formatted_df._jdf.queryExecution().executedPlan().toString()
    )
    assert format_conversations(turns_df.limit(0), TOOL_SCHEMAS).collect() == []


@pytest.mark.parametrize(
    ("schema", "valid", "invalid"),
    [
        (
            {"type": "integer", "minimum": 1, "exclusiveMaximum": 3},
            [1, 2.0],
            [0, 3, 1.5, "1", True, None],
        ),
        (
            {"type": ["string", "null"], "maxLength": 2, "pattern": "^a"},
            ["a😀", None],
            ["abc", "b", 1],
        ),
        (
            {"enum": ["a", 1, {"x": 1, "y": 2}]},
            ["a", 1, {"y": 2, "x": 1}],
            ["1", [], None],
        ),
        (
            {"items": {"anyOf": [{"type": "boolean"}, {"const": 0}]}, "minItems": 1},
            [[True, 0], 5],
            [[], [None]],
        ),
        (
            {
                "properties": {"p": {"type": "object", "required": ["q"]}},
                "additionalProperties": False,
            },
            [{}, {"p": {"q": None}}],
            [{"p": {}}, {"p": None}, {"r": 1}],
        ),
        (
            {"oneOf": [{"type": "integer"}, {"minimum": 2}]},
            [1, 2.5, "a", None],
            [3, 1.5],
        ),
        ({"not": {"type": ["null", "string"]}}, [1, []], [None, "a"]),
        (
            {"if": {"required": ["a"]}, "then": {"required": ["b"]}},
            [{}, {"a": 1, "b": 2}],
            [{"a": None}],
        ),
        ({"if": {"type": "string"}, "else": {"const": 1}}, ["a", 1], [2, None]),
        ({"multipleOf": 0.1}, [0.3, -7, 0, "a"], [0.35, 1e-7]),
        ({"multipleOf": 2}, [4, 4.0, 1e30], [3, 2**53 + 1]),
        (
            {"prefixItems": [{"type": "string"}], "items": {"type": "integer"}},
            [[], ["a"], ["a", 1]],
            [[1], ["a", "b"]],
        ),
        (
            {"uniqueItems": True},
            [[], [1, "1", None], 5],
            [[1, 1.0], [None] * 2, [{"a": 1, "b": 2}, {"b": 2, "a": 1}]],
        ),
        ({"uniqueItems": False}, [[1, 1]], []),
        (
            {"minProperties": 1, "maxProperties": 1},
            [{"a": None}, []],
            [{}, {"a": 1, "b": 2}],
        ),
        (
            {
                "$defs": {
                    "a/b": {"anyOf": [{"type": "integer"}]},
                    "row": {"items": {"$ref": "#/$defs/a~1b/anyOf/0"}},
                },
                "properties": {
                    "p": {"$ref": "#/$defs/row"},
                    "q": {"$ref": "#/$defs/row", "minItems": 1},
                },
            },
            [{"p": [], "q": [1]}],
            [{"p": ["1"]}, {"q": []}],
        ),
    ],
)
def test_schema_keywords(spark, schema, valid, invalid):
    values_df = make_df(
        spark, enumerate(map(json.dumps, [*valid, *invalid])), "n int, value string"
    )
    validated_df = values_df.select(
        "n", conforms(parse_json("value"), schema).alias("valid")
    )
    assert [is_valid for _, is_valid in collect_rows(validated_df)] == [True] * len(
        valid
    ) + [False] * len(invalid)


@pytest.mark.parametrize(
    ("schema", "complaint"),
    [
        ({"unevaluatedItems": False}, "unevaluatedItems"),
        ({"$ref": "#/$defs/missing"}, "no part"),
        ({"$ref": "other.json#/$defs/a", "$defs": {"a": True}}, "no part"),
        ({"items": {"$ref": "#"}}, "recursive"),
        (
            {"$ref": "#/$defs/a", "$defs": {"a": {"items": {"$ref": "#/$defs/a"}}}},
            "recursive",
        ),
    ],
)
def test_rejects_unsupported_schemas(spark, schema, complaint):
    with pytest.raises(ValueError, match=complaint):
        conforms(col("value"), schema)
