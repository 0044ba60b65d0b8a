"""Near-duplicate document detection with SimHash.

Each text is read once and reduced to a 64-bit fingerprint. Fingerprints are deduplicated before the
search, so its cost does not depend on the number of exact copies.
"""

from functools import partial
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, row_number, struct, to_json
from xxhash import xxh64_intdigest

from scanwise.llm.pigeonring import BITS, find_spanning_edges
from scanwise.llm.rows import document_key, text_or_empty, unique_column_name
from scanwise.llm.workers import with_computed_columns
from scanwise.operators.graph import weak_components
from scanwise.operators.scale.joins import prepare_salted_join
from scanwise.sources.scratch import materialize, materialized

HASH_SEED = 42


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute the SimHash fingerprint of a UTF-8 text as a signed long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on ASCII
    whitespace, and only ASCII letters are lowercased. A text shorter than a shingle is treated as a single
    shingle, and a text without words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_bucket: int = 4096,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row of ``docs(doc_id, text)``.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the minimum
    ``doc_id`` in the connected component. ``max_bucket`` limits the work per task and does not affect the
    result.

    Null and empty texts have fingerprint 0 and are matched like any other. Texts are never truncated.
    Duplicate input rows produce duplicate output rows. Null ids are skipped when choosing ``component_id``,
    so it is null only if every id in the component is null. Other columns are ignored, and empty input
    gives empty output.
    """
    doc_fingerprints, representatives = _build_simhash_groups(
        docs, shingle_words, max_distance, max_bucket
    )
    return prepare_salted_join(doc_fingerprints, ["fingerprint"], "inner")(
        representatives
    ).selectExpr("doc.id AS doc_id", "fingerprint", "leader.id AS component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_bucket: int = 4096,
) -> DataFrame:
    """Keep exactly one row per group from ``near_duplicate_groups``, with all its columns unchanged.

    The row with the smallest ``doc_id`` is kept, with nulls ordered last. Ties are broken by a hash of the
    text, then by the other columns. Identical rows are deduplicated.
    """
    _, representatives = _build_simhash_groups(
        docs, shingle_words, max_distance, max_bucket
    )
    key_col = unique_column_name(docs, "doc")
    rank_col = unique_column_name(docs, "place")
    tiebreaker = to_json(struct("*").dropFields("text"))
    # Match the representatives' key type exactly so that the join reuses the window's shuffle of the texts.
    join_key = document_key().cast(representatives.schema["leader"].dataType)
    return (
        docs.withColumns({rank_col: tiebreaker, key_col: join_key})
        .withColumn(
            rank_col, row_number().over(Window.partitionBy(key_col).orderBy(rank_col))
        )
        .filter(col(rank_col) == 1)
        .join(
            representatives.select(col("leader").alias(key_col)).distinct(),
            key_col,
            "left_semi",
        )
        .drop(key_col, rank_col)
    )


def _build_simhash_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, max_bucket: int
) -> tuple[DataFrame, DataFrame]:
    """Fingerprint the documents and choose a representative for each near-duplicate group.

    Returns a materialized ``(doc, fingerprint)`` table with one row per input row, and a
    ``(fingerprint, leader)`` table that maps each distinct fingerprint to its group's representative.
    """
    if shingle_words < 1 or not 0 <= max_distance < BITS // 2:
        raise ValueError(
            f"shingle_words must be positive and max_distance below {BITS // 2}"
        )
    texts = docs.select(
        document_key().alias("doc"), text_or_empty().cast("binary").alias("text")
    )
    hashed = with_computed_columns(
        texts, col("text"), partial(_fingerprint_row, shingle_words), "fingerprint long"
    )
    doc_fingerprints = materialize(hashed.drop("text"))
    min_doc = F.min(struct(isnull("doc.id"), "doc"))["doc"].alias("doc")
    distinct_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(min_doc)
    )
    with materialized(
        find_spanning_edges(distinct_fingerprints, max_distance, max_bucket)
    ) as edges:
        components = weak_components(edges).toDF("fingerprint", "component")
    component_min_docs = (
        distinct_fingerprints.join(components, "fingerprint")
        .groupBy("component")
        .agg(min_doc)
    )
    matched = prepare_salted_join(components, ["component"], "inner")(
        component_min_docs
    ).selectExpr("fingerprint", "doc AS leader")
    representatives = distinct_fingerprints.join(matched, "fingerprint", "left")
    return doc_fingerprints, representatives.select(
        "fingerprint", coalesce("leader", "doc").alias("leader")
    )


def _fingerprint_row(shingle_words: int, text: bytes) -> tuple[int]:
    return (fingerprint(text, shingle_words),)
