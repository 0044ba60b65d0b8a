"""End-to-end tests for each CLI command. The password and chat are synthetic test data."""

import json
import os

import pytest
from pyspark.errors import AnalysisException

from scanwise.llm.cli import main
from scanwise.llm.jobs import TOKENIZER_FILE
from tests.llm.support import DOCUMENT_SCHEMA, prose
from tests.support import make_df, collect_rows

DOCS = [(1, prose(1, 100)), (2, prose(1, 100)), (3, "MIT License, password: made-up-1")]
TOOL_CALL_JSON = json.dumps([{"id": "a", "name": "add", "arguments": {}}])
TABLES = {
    "docs": (DOCS, DOCUMENT_SCHEMA),
    "labels": ([(1, 1, 0)], "doc_id long, quality int, toxic int"),
    "items": ([(1, prose(1, 20))], "item_id long, text string"),
    "pages": ([("<nav>Menu</nav><p>Text",)], "html string"),
    "turns": (
        [(1, 0, "assistant", "", TOOL_CALL_JSON)],
        "conv_id long, turn long, role string, text string, tool_calls string",
    ),
}


@pytest.fixture(scope="module")
def paths(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("inputs")
    for name, (rows, schema) in TABLES.items():
        make_df(spark, rows, schema).write.parquet(f"{input_dir}/{name}")
    (input_dir / "tools").write_text(json.dumps({"add": {"required": ["a"]}}))
    tokenizer_path = f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    return {name: f"{input_dir}/{name}" for name in (*TABLES, "tools")} | {
        "vocabulary": tokenizer_path
    }


@pytest.mark.parametrize(
    ("command", "shown", "expected"),
    [
        ("filter-quality docs --labels labels", "doc_id", [1, 2]),
        ("drop-near-duplicates docs", "doc_id", [1, 3]),
        ("remove-repeats docs --window-words 100", "n_removed", [0, 0, 100]),
        ("decontaminate docs --benchmark items --min-containment 0.9", "doc_id", [3]),
        (
            "redact-secrets docs --mark ***",
            "endswith(text, ': ***')",
            [False, False, True],
        ),
        ("scan-licenses docs", "labels", [[], [], ["mit"]]),
        ("score-toxicity docs --labels labels", "score", [0.0] * 3),
        ("extract-text pages", "text", ["Text"]),
        (
            "format-chats turns --tools tools",
            "problems",
            [["invalid_arguments", "unanswered"]],
        ),
        (
            "tokenize docs --tokenizer vocabulary",
            "size(token_ids) > 100",
            [False, True, True],
        ),
    ],
)
def test_command_writes_operator_output(
    spark, paths, tmp_path, command, shown, expected
):
    main([*(paths.get(arg, arg) for arg in command.split()), f"{tmp_path}/result"])
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/result").selectExpr(shown)
    ) == list(zip(expected))


def test_does_not_overwrite_existing_output(spark, paths):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(["extract-text", paths["pages"], paths["docs"]])
    assert collect_rows(spark.read.parquet(paths["docs"])) == DOCS


def test_reports_missing_required_option(capsys):
    with pytest.raises(SystemExit):
        main(["decontaminate", "docs", "result"])
    assert "required: --benchmark" in capsys.readouterr().err
