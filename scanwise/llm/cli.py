"""Apply one training-data operator to a Parquet table, and write its result to a new folder."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from scanwise.llm.bpe import Tokenizer
from scanwise.llm.decontaminate import drop_contaminated
from scanwise.llm.html_text import extract_main_text
from scanwise.llm.licenses import scan_licenses
from scanwise.llm.quality import PRIOR_MODEL, drop_low_quality, fit_line_model
from scanwise.llm.secret_scan import redact_secrets
from scanwise.llm.simhash import drop_near_duplicates
from scanwise.llm.substrings import remove_duplicate_substrings
from scanwise.llm.tool_calls import format_conversations
from scanwise.llm.toxicity import fit_lexicon, score_toxicity
from scanwise.session import build_session

# Maps parameter annotations to argparse types. Parameters of other types keep their defaults.
_ARGUMENT_TYPES = {int: int, float: float, str: str, str | None: str}


def _filter_quality(
    docs: DataFrame, labels: str | None = None, min_content_share: float = 0.5
) -> DataFrame:
    model = (
        fit_line_model(docs, docs.sparkSession.read.parquet(labels))
        if labels
        else PRIOR_MODEL
    )
    return drop_low_quality(docs, model, min_content_share)


def _decontaminate(
    docs: DataFrame,
    benchmark: str,
    shingle_words: int = 5,
    min_containment: float = 0.8,
) -> DataFrame:
    return drop_contaminated(
        docs, docs.sparkSession.read.parquet(benchmark), shingle_words, min_containment
    )


def _score_toxicity(docs: DataFrame, labels: str) -> DataFrame:
    return score_toxicity(
        docs, fit_lexicon(docs, docs.sparkSession.read.parquet(labels))
    )


def _format_chats(
    turns: DataFrame, tools: str | None = None, max_messages: int = 1024
) -> DataFrame:
    return format_conversations(
        turns, json.loads(Path(tools).read_bytes()) if tools else {}, max_messages
    )


def _tokenize(docs: DataFrame, tokenizer: str) -> DataFrame:
    return Tokenizer(docs.sparkSession, tokenizer).encode(docs)


# Maps each command to (help text, operator). Operators take a DataFrame; their other parameters become CLI options.
_COMMANDS = {
    "filter-quality": (
        "drop short, repetitive and mostly boilerplate documents",
        _filter_quality,
    ),
    "drop-near-duplicates": (
        "keep one document of each group of near duplicates",
        drop_near_duplicates,
    ),
    "remove-repeats": (
        "cut out passages that an earlier document has",
        remove_duplicate_substrings,
    ),
    "decontaminate": ("drop documents that contain a benchmark item", _decontaminate),
    "redact-secrets": ("replace credentials by a mark", redact_secrets),
    "scan-licenses": ("add each document's licence statements", scan_licenses),
    "score-toxicity": (
        "add a toxicity score, learned from labelled documents",
        _score_toxicity,
    ),
    "extract-text": ("add the main text of each web page", extract_main_text),
    "format-chats": (
        "link tool calls and write each chat as canonical JSON",
        _format_chats,
    ),
    "tokenize": ("add each document's token ids", _tokenize),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. If the output directory already exists, fail without modifying it."""
    options = vars(_build_parser().parse_args(argv))
    command, input_path, output_path = map(options.pop, ("command", "input", "output"))
    _, operator = _COMMANDS[command]
    spark = SparkSession.getActiveSession() or build_session()
    operator(spark.read.parquet(input_path), **options).write.parquet(output_path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m scanwise.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (help_text, operator) in _COMMANDS.items():
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.add_argument("input", help="a Parquet file, folder or URI")
        subparser.add_argument("output", help="a folder or URI that does not exist yet")
        _add_options(subparser, operator)
    return parser


def _add_options(
    subparser: argparse.ArgumentParser, operator: Callable[..., DataFrame]
) -> None:
    for name, parameter in inspect.signature(operator).parameters.items():
        if arg_type := _ARGUMENT_TYPES.get(parameter.annotation):
            required = parameter.default is parameter.empty
            subparser.add_argument(
                f"--{name.replace('_', '-')}",
                type=arg_type,
                required=required,
                default=argparse.SUPPRESS,
                help=None if required else f"default: {parameter.default}",
            )
