"""Format conversations with tool calls as canonical JSON, using only DataFrame functions.

Each turn has ``conv_id``, ``turn``, ``role`` and ``text``, plus two optional columns used by chat APIs:

``tool_calls``    a JSON array of ``{"id", "name", "arguments", "depends_on"}``. The name and arguments may
                  be nested under ``"function"``, and the arguments may be a JSON-encoded string.
``tool_call_id``  for turns with role ``tool``, the id of the call being answered.

Canonical JSON has recursively sorted keys, no whitespace and no null message fields.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    flatten,
    isnull,
    lit,
    parse_json,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    trim,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
    zeroifnull,
)

from scanwise.functions.common import with_pushdown_barrier, let, true_condition_names
from scanwise.llm.json_schema import Schema, conforms, has_type
from scanwise.llm.rows import text_or_empty
from scanwise.operators.scale.joins import join_dimension
from scanwise.operators.scale.ordered import with_running_aggregates
from scanwise.sources.scratch import materialize, materialize_all


def link_tool_calls(turns: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """Return ``(conv_id, place, message, problems)`` for each turn, tool call and tool result.

    ``tools`` maps each tool name to the JSON Schema of its arguments. ``place`` is the sort key within a
    conversation: calls follow their turn in topological order, with ties in input order, and each result
    follows its call regardless of when it arrived. Invalid rows are kept and flagged in ``problems``:

    turns    ``malformed_calls`` (the raw text is preserved), ``missing_role``
    calls    ``unknown_tool``, ``invalid_arguments``, ``unanswered``, ``duplicate_id``,
             ``dependency_cycle`` (sorted last), ``unmet_dependency`` (no matching earlier call)
    results  ``orphan_result`` (stays at its own turn), ``result_before_call``, ``duplicate_result``

    Null text is treated as empty, and text is never truncated. Null turn numbers sort last, and ties on turn
    number are broken by a content hash. Null ``conv_id`` values form one conversation, and null call ids
    never match. Duplicate rows produce duplicate messages with the same ``place`` and are not flagged as
    ``duplicate_id``. Other columns are ignored. Empty input produces empty output.
    """
    turns = _normalise_turns(turns)
    is_result = col("role").eqNullSafe("tool")
    chat_turns = turns.filter(~is_result).withColumn(
        "calls", with_pushdown_barrier(_parse_tool_calls())
    )
    calls, results = materialize_all(
        _explode_calls(chat_turns.filter("tool_calls IS NOT NULL"), tools),
        turns.filter(is_result).select(
            "conv_id", "at", "text", "tool_call_id", _call_join_key("tool_call_id")
        ),
    )
    links = materialize(_links(calls, results))
    return (
        _build_turn_messages(chat_turns)
        .unionByName(_build_call_messages(calls, links))
        .unionByName(_build_result_messages(results, links))
    )


def format_conversations(
    turns: DataFrame, tools: Mapping[str, Schema], max_messages: int = 1024
) -> DataFrame:
    """Aggregate the messages from ``link_tool_calls`` into ``(conv_id, part, n_messages, problems, json)``.

    ``json`` is ``{"messages":[...]}`` and ``problems`` lists the record's distinct problems in sorted order.
    Conversations longer than ``max_messages`` are split into parts, numbered from 0, so no task has to hold
    one in full. Duplicate rows are deduplicated; see ``link_tool_calls`` for all other edge cases.
    """
    messages = link_tool_calls(turns, tools).withColumn("chat", struct("conv_id"))
    long_chats = materialize(
        messages.groupBy("chat").count().filter(col("count") > max_messages)
    )
    with_part = messages.withColumn("part", lit(0).cast("long"))
    if not long_chats.isEmpty():
        with_count = materialize(
            join_dimension(with_part, long_chats, ["chat"], "left", stored=True)
        )
        long_chat_rows = with_count.filter("count IS NOT NULL").distinct()
        numbered = with_running_aggregates(
            long_chat_rows, ["chat"], ["place"], sum_before={"position": lit(1)}
        )
        numbered = numbered.withColumn(
            "part", expr(f"position div {max_messages}")
        ).drop("position")
        with_part = with_count.filter("count IS NULL").unionByName(numbered)
    sorted_messages = sort_array(
        collect_set(struct("place", "message", "problems"))
    ).alias("ordered")
    return (
        with_part.groupBy("conv_id", "part")
        .agg(sorted_messages)
        .select(
            "conv_id",
            "part",
            size("ordered").cast("long").alias("n_messages"),
            sort_array(array_distinct(flatten("ordered.problems"))).alias("problems"),
            concat(
                lit('{"messages":['), array_join("ordered.message", ","), lit("]}")
            ).alias("json"),
        )
    )


def _normalise_turns(turns: DataFrame) -> DataFrame:
    """Select the input columns and add ``at``, a sort key that identifies each turn in a conversation."""
    input_columns = {name.lower() for name in turns.columns}
    string_columns = [
        (col(name) if name in input_columns else lit(None)).cast("string").alias(name)
        for name in ("role", "tool_calls", "tool_call_id")
    ]
    turn_key = struct(
        isnull("turn").alias("unnumbered"),
        "turn",
        xxhash64("role", "text", "tool_calls", "tool_call_id").alias("content"),
    )
    return turns.select(
        "conv_id", "turn", text_or_empty().alias("text"), *string_columns
    ).withColumn("at", turn_key)


def _call_join_key(id_column: str) -> Column:
    """Build the join key for a call. Null ids are salted with the turn key to avoid skew."""
    salt = when(isnull(id_column), col("at"))
    return struct("conv_id", col(id_column).alias("id"), salt.alias("at")).alias("link")


def _parse_tool_calls() -> Column:
    return try_variant_get(try_parse_json("tool_calls"), "$", "array<variant>")


def _explode_calls(chat_turns: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """Return one row per call, with ``step`` as its 1-based position within the turn."""
    arguments = col("call.arguments")
    valid = lit(None).cast("boolean")
    for name, schema in tools.items():
        valid = when(
            col("call.name") == name,
            arguments.isNotNull() & conforms(arguments, schema),
        ).otherwise(valid)
    message = _to_sorted_json(
        arguments=coalesce(arguments, "call.written"),
        depends_on=when(size("call.needs") > 0, col("call.needs")),
        id=col("id"),
        name=col("call.name"),
        role=lit("tool_call"),
    )
    with_order = chat_turns.withColumn(
        "order",
        with_pushdown_barrier(_topological_sort(transform("calls", _parse_call))),
    )
    return (
        with_order.withColumn("placed", size("order.placed"))
        .select(
            "conv_id",
            "at",
            "placed",
            posexplode(concat("order.placed", "order.waiting")).alias("n", "call"),
        )
        .withColumn("id", col("call.id"))
        .select(
            "conv_id",
            "at",
            _call_join_key("id"),
            (col("n") + 1).alias("step"),
            "call.name",
            "call.needs",
            (col("n") >= col("placed")).alias("cyclic"),
            valid.alias("valid"),
            message.alias("message"),
        )
    )


def _parse_call(call: Column) -> Column:
    def get_field(name: str, data_type: str) -> Column:
        return coalesce(
            *(
                try_variant_get(call, f"{prefix}.{name}", data_type)
                for prefix in ("$.function", "$")
            )
        )

    raw_args = coalesce(get_field("arguments", "variant"), parse_json(lit("{}")))
    decoded_args = try_parse_json(try_variant_get(raw_args, "$", "string"))
    depends_on = array_compact(
        coalesce(
            get_field("depends_on", "array<string>"), array().cast("array<string>")
        )
    )
    return struct(
        get_field("id", "string").alias("id"),
        get_field("name", "string").alias("name"),
        raw_args.alias("written"),
        when(has_type(raw_args, "string"), decoded_args)
        .otherwise(raw_args)
        .alias("arguments"),
        sort_array(array_distinct(depends_on)).alias("needs"),
    )


def _topological_sort(calls: Column) -> Column:
    """Sort a turn's calls into ``placed`` with Kahn's algorithm; calls blocked by a cycle stay in ``waiting``."""

    def make_state(
        sorted_calls: Column, pending_calls: Column, is_done: Column
    ) -> Column:
        return struct(
            sorted_calls.alias("placed"),
            pending_calls.alias("waiting"),
            is_done.alias("stuck"),
        )

    def add_next_level(acc: Column, pending_ids: Column) -> Column:
        ready = F.filter(
            acc["waiting"], lambda call: ~arrays_overlap(call["needs"], pending_ids)
        )
        blocked = F.filter(
            acc["waiting"], lambda call: arrays_overlap(call["needs"], pending_ids)
        )
        return let(
            ready,
            lambda level: make_state(
                concat(acc["placed"], level), blocked, size(level) == 0
            ),
        )

    def step(acc: Column, _: Column) -> Column:
        pending_ids = array_compact(acc["waiting"]["id"])
        return when(acc["stuck"], acc).otherwise(
            let(pending_ids, lambda ids: add_next_level(acc, ids))
        )

    return let(
        calls,
        lambda items: aggregate(
            items, make_state(F.slice(items, 1, 0), items, lit(False)), step
        ),
    )


def _links(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Hash join calls to results, pre-aggregating both sides to one row per id to avoid hot keys."""
    call = struct("at", "step", "name")
    calls_by_id = calls.filter("link.id IS NOT NULL").groupBy("link")
    calls_by_id = calls_by_id.agg(
        F.min(call).alias("first_call"),
        (F.min(call) != F.max(call)).alias("called_again"),
    )
    results_by_id = results.groupBy("link").agg(
        (F.min("at") != F.max("at")).alias("answered_again")
    )
    return calls_by_id.join(results_by_id.hint("shuffle_hash"), "link", "left")


def _build_turn_messages(chat_turns: DataFrame) -> DataFrame:
    malformed = coalesce(
        ~trim("tool_calls").isin("", "null") & isnull("calls"), lit(False)
    )
    message = _to_sorted_json(
        content=col("text"),
        role=col("role"),
        tool_calls=when(malformed, col("tool_calls")),
    )
    problems = {"malformed_calls": malformed, "missing_role": isnull("role")}
    return _select_messages(chat_turns, col("at"), lit(0), False, message, problems)


def _build_call_messages(calls: DataFrame, links: DataFrame) -> DataFrame:
    caller_key = struct("conv_id", "at", "step").alias("caller")
    dependencies = calls.withColumn("needed", explode("needs")).select(
        caller_key, _call_join_key("needed")
    )
    unmet_deps = (
        join_dimension(dependencies, links, ["link"], "left", stored=True)
        .filter("first_call IS NULL OR first_call.at > caller.at")
        .select("caller", lit(True).alias("unmet"))
        .distinct()
    )
    flagged = join_dimension(
        calls.select("*", caller_key),
        materialize(unmet_deps),
        ["caller"],
        "left",
        stored=True,
    )
    problems = {
        "unknown_tool": isnull("valid"),
        "invalid_arguments": ~col("valid"),
        "unanswered": isnull("answered_again"),
        "duplicate_id": col("called_again"),
        "dependency_cycle": col("cyclic"),
        "unmet_dependency": col("unmet"),
    }
    linked = join_dimension(flagged, links, ["link"], "left")
    return _select_messages(
        linked, col("at"), col("step"), False, col("message"), problems
    )


def _build_result_messages(results: DataFrame, links: DataFrame) -> DataFrame:
    message = _to_sorted_json(
        content=col("text"),
        name=col("first_call.name"),
        role=lit("tool"),
        tool_call_id=col("tool_call_id"),
    )
    problems = {
        "orphan_result": isnull("first_call"),
        "result_before_call": col("at.turn") < col("first_call.at.turn"),
        "duplicate_result": col("answered_again"),
    }
    linked = join_dimension(results, links, ["link"], "left", stored=True)
    turn_key = coalesce("first_call.at", "at")
    step = zeroifnull("first_call.step")
    return _select_messages(linked, turn_key, step, True, message, problems)


def _select_messages(
    df: DataFrame,
    turn_key: Column,
    step: Column,
    is_result: bool,
    message: Column,
    problems: dict[str, Column],
) -> DataFrame:
    sort_key = struct(
        turn_key.alias("turn"),
        step.alias("step"),
        lit(is_result).alias("is_result"),
        "at",
    )
    return df.select(
        "conv_id",
        sort_key.alias("place"),
        message.alias("message"),
        true_condition_names(problems).alias("problems"),
    )


def _to_sorted_json(**fields: Column) -> Column:
    return to_json(
        struct(*(fields[name].alias(name) for name in sorted(fields))),
        {"ignoreNullFields": "true"},
    )
