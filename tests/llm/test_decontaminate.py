"""Check the containment search against a brute-force comparison of all document and benchmark item pairs."""

import random
import re

import pytest

from scanwise.llm.decontaminate import drop_contaminated, find_contamination
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_unchanged,
    create_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import make_df, sort_rows, collect_rows

BOILERPLATE_PROMPT = "which of the following is the best answer"
ITEMS = [
    *(
        (n, prose(n, length))
        for n, length in enumerate([5, 6, 9, 14, 20, 21, 37, 68, 69, 300])
    ),
    *((n, f"{BOILERPLATE_PROMPT} {prose(n, 12)}") for n in range(20, 30)),
    (30, "one"),
    (31, ""),
    (32, None),
    (None, prose(33, 25)),
    (3, prose(3, 14)),
]


def corrupt_text(text, seed):
    """Simulate an inexact quotation by replacing up to two words and possibly truncating the text."""
    rng, words = random.Random(seed), text.split()
    for _ in range(rng.randint(0, 2)):
        words[rng.randrange(len(words))] = "other"
    return " ".join(words[: round(len(words) * rng.uniform(0.75, 1.1))])


DOCS = [
    *(
        (n, f"{prose(n, 40)} {corrupt_text(ITEMS[n % 20][1], n)}\n{prose(-n, 9)}")
        for n in range(1000, 1200)
    ),
    (1, prose(3, 14).upper().replace(" ", ",\n")),
    (2, " ".join(prose(3, 14).split()[:12])),
    (3, " ".join(prose(3, 14).split()[:11])),
    (4, f"{prose(99, 30_000)} {prose(0, 5)} {prose(33, 25)}"),
    (5, BOILERPLATE_PROMPT),
    (None, prose(4, 20)),
    *[(6, prose(6, 37))] * 2,
    *EDGE_CASE_ROWS,
]


def compute_shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))}


def compute_expected_pairs(min_containment_percent):
    items = [
        (item_id, compute_shingles(text))
        for item_id, text in set(ITEMS)
        if compute_shingles(text)
    ]
    for doc_id, text in set(DOCS):
        doc_shingles = compute_shingles(text)
        for item_id, item_shingles in items:
            if 100 * len(doc_shingles & item_shingles) >= min_containment_percent * len(
                item_shingles
            ):
                yield doc_id, text, item_id, len(doc_shingles & item_shingles), len(
                    item_shingles
                )


def create_benchmark_df(spark, items):
    return with_conflicting_columns(make_df(spark, items, "item_id long, text string"))


@pytest.mark.parametrize(("session", "percent"), [("at_scale", 80), ("spark", 50)])
def test_contamination_pairs_match_brute_force(request, session, percent):
    spark = request.getfixturevalue(session)
    actual_df = find_contamination(
        create_documents_df(spark, DOCS),
        create_benchmark_df(spark, ITEMS),
        min_containment=percent / 100,
    )
    expected = [
        (doc_id, item_id, overlap, size, overlap / size)
        for doc_id, _, item_id, overlap, size in compute_expected_pairs(percent)
    ]
    assert (2, 3, 8, 10, 0.8) in expected
    assert collect_rows(actual_df) == sort_rows(expected)
    assert not re.search(
        "Python|InArrow|Cartesian",
        actual_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_drops_only_contaminated_rows(spark):
    contaminated_docs = {pair[:2] for pair in compute_expected_pairs(80)}
    clean_df = drop_contaminated(
        create_documents_df(spark, DOCS), create_benchmark_df(spark, ITEMS)
    )
    assert collect_rows(clean_df, "doc_id", "text") == sort_rows(
        doc for doc in DOCS if doc not in contaminated_docs
    )
    assert_conflicting_columns_unchanged(clean_df)


@pytest.mark.parametrize(("docs", "items"), [([], ITEMS), (DOCS[:5], [])])
def test_returns_no_pairs_when_either_input_is_empty(spark, docs, items):
    assert (
        find_contamination(
            create_documents_df(spark, docs), create_benchmark_df(spark, items)
        ).collect()
        == []
    )
