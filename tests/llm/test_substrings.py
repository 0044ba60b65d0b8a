"""Test anchor-based substring deduplication against a brute-force n-gram index."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from scanwise.llm.substrings import remove_duplicate_substrings
from tests.llm.support import EDGE_CASE_ROWS, create_documents_df, prose, split_words
from tests.support import sort_rows, collect_rows

_rng = random.Random(9)
SOURCE_WORDS = prose(0, 300).split()
DOCS = [
    (-5, " ".join(SOURCE_WORDS)),
    *(
        (
            100 + n,
            " ".join(
                [prose(100 + n, n % 9 + 1), *SOURCE_WORDS[n : n + 12 + n % 3], "end"]
            ),
        )
        for n in range(63)
    ),
    *((200 + n, f"{prose(200 + n, n + 1)}\n{prose(1, 55)}") for n in range(40)),
    *((300 + n, prose(2, 30)) for n in range(40)),
    *((400 + n, " ".join(_rng.choices("ab", k=90))) for n in range(30)),
    (500, f"{prose(3, 20)} {prose(3, 20)}"),
    (501, "x " * 5000),
    (502, "x " * 13),
    (None, prose(905, 80)),
    (2**62, prose(909, 60_000)[-400:]),
    *EDGE_CASE_ROWS,
]


def reference_substring_dedup(window):
    def extract_ngrams(text):
        words = split_words(text)
        return [tuple(words[n : n + window]) for n in range(len(words) - window + 1)]

    ranked_docs, min_ranks = [
        (math.inf if doc_id is None else doc_id, doc_id, text) for doc_id, text in DOCS
    ], {}
    for rank, _, text in ranked_docs:
        min_ranks |= {
            ngram: min(rank, min_ranks.get(ngram, rank))
            for ngram in extract_ngrams(text)
        }
    for rank, doc_id, text in ranked_docs:
        removed_positions = {
            n + k
            for n, ngram in enumerate(extract_ngrams(text))
            if min_ranks[ngram] < rank
            for k in range(window)
        }
        remaining_words = [
            word
            for n, word in enumerate(split_words(text))
            if n not in removed_positions
        ]
        yield doc_id, len(remaining_words) + len(removed_positions), len(
            removed_positions
        ), remaining_words


@pytest.mark.parametrize(
    ("window", "shard_bytes"), [(13, 8 << 20), (13, 20_000), (4, 8 << 20), (1, 8 << 20)]
)
def test_matches_brute_force_at_every_alignment(spark, window, shard_bytes):
    rows = remove_duplicate_substrings(
        create_documents_df(spark, DOCS), window, shard_bytes
    ).collect()
    actual = sort_rows(
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text)) for row in rows
    )
    assert actual == sort_rows(reference_substring_dedup(window))


def test_removes_maximal_duplicate_spans_and_preserves_formatting(spark):
    docs = [
        (1, "a b c d e"),
        (2, "e f g"),
        (3, "Title\n\n a b\tc d e f g  middle\nb c d"),
    ]
    assert collect_rows(
        remove_duplicate_substrings(create_documents_df(spark, docs), 3).filter(
            "doc_id = 3"
        ),
        "repeats",
        "text",
    ) == [([(1, 8, 1), (9, 12, 1)], "Title\n\n middle\n")]


def test_heavily_duplicated_rows_are_distributed_across_shards(spark):
    text = prose(4, 40)
    docs_df = create_documents_df(
        spark, [(1, text), *[(2, text)] * 400, *[(None, None)] * 400]
    )
    rows = (
        remove_duplicate_substrings(docs_df, shard_bytes=20_000)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert Counter((row.doc_id, row.n_removed) for row in rows) == {
        (1, 0): 1,
        (2, 40): 400,
        (None, 0): 400,
    }
    assert max(Counter(row.task for row in rows).values()) < 200


def test_multiple_shards_share_a_partition(spark):
    docs = [(n, f"{prose(n, 40)} {prose(0, 13)}") for n in range(1, 201)]
    shard_bytes = sum(len(text.encode()) for _, text in docs) // 100
    result_df = remove_duplicate_substrings(
        create_documents_df(spark, docs), shard_bytes=shard_bytes
    )
    rows = result_df.withColumn("task", spark_partition_id()).collect()
    assert Counter(row.n_removed >= 13 for row in rows) == {False: 1, True: 199}
    assert 8 < len({row.task for row in rows}) < 20


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(create_documents_df(spark, [])).collect() == []
