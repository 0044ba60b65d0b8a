"""Synthetic text and edge-case rows for the corpus operator tests."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string"

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we zi ré kö".split()

# Names that collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = (
    "computed doc place row hash slot mask bits hashed count words label fingerprint component leader kept "
    "n_words score secrets redacted labels shard draw item size token_ids decoded link at message part"
).split()


def prose(seed: int, num_words: int) -> str:
    """Generate synthetic text with twelve words per sentence and three sentences per line."""
    rng = random.Random(seed)
    sentence_endings = {11: ". ", 23: ". ", 35: ".\n"}
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return (
        "".join(
            word + sentence_endings.get(n % 36, " ") for n, word in enumerate(words)
        ).rstrip(". \n")
        + "."
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c"),
    (903, "One"),
    (904, "two\u00a0joined İ\x1fß 😀\x00"),
    (905, prose(905, 80)),
    (905, prose(905, 80)),
    (905, prose(906, 80)),
    (None, prose(907, 80)),
    (None, prose(908, 80)),
    (None, None),
    (909, prose(909, 60_000)),
]


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a multi-partition documents DataFrame with extra columns whose names conflict or need quoting."""
    return with_conflicting_columns(
        make_df(spark, rows, DOCUMENT_SCHEMA).repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(name) for name in (*CONFLICTING_COLUMNS, "odd.name")}
    )


def assert_conflicting_columns_unchanged(result: DataFrame) -> None:
    assert result.columns == ["doc_id", "text", *CONFLICTING_COLUMNS, "odd.name"]
    assert result.select(*CONFLICTING_COLUMNS).distinct().collect() == [
        tuple(CONFLICTING_COLUMNS)
    ]
