"""Test the CRF against brute-force enumeration and quality metrics against a reference implementation."""

from collections import Counter
from itertools import pairwise, product
from textwrap import fill

import numpy as np
import pytest
from pyspark.sql.functions import avg, expr

from scanwise.llm.crf import ChainCrf
from scanwise.llm.jobs import read_table
from scanwise.llm.quality import (
    PRIOR_MODEL,
    assess_quality,
    drop_low_quality,
    fit_line_model,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_unchanged,
    create_documents_df,
    prose,
    split_words,
)
from tests.support import make_df, sort_rows, collect_rows

BOILERPLATE_TEXT = "Home | News | Sport | Weather\nSIGN UP NOW!!\nWe use cookies. Read our privacy policy."

# Synthetic documents, some with deliberate quality issues.
DOCS = [
    (1, prose(1, 300)),
    (
        2,
        f"{BOILERPLATE_TEXT}\n\n{prose(2, 72)}\nIndeed\n{prose(3, 72)}\n© 2024 All rights reserved",
    ),
    (3, " | ".join(prose(4, 200).split())),
    (4, "".join(f"{word}### " for word in prose(5, 200).split())),
    (5, "\n".join([prose(6, 30)] * 5)),
    (6, prose(7, 49)),
    (7, prose(7, 50)),
    (8, " ".join([prose(8, 15), prose(9, 30), prose(8, 15)])),
    (9, "a a a a\r\na a a a\na a a a\r\n \n \n"),
    *EDGE_CASE_ROWS,
]


def reference_quality_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigram_counts = Counter(tuple(words[n : n + 3]) for n in range(len(words) - 2))
    repeated_positions = {
        n + k
        for n in range(len(words) - 2)
        if trigram_counts[tuple(words[n : n + 3])] > 1
        for k in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def score_label_sequence(model, features, labels):
    return features @ model.weights @ labels + sum(
        model.transitions[2 * a + b] for a, b in pairwise(labels)
    )


@pytest.mark.parametrize("length", range(1, 9))
def test_viterbi_matches_brute_force(length):
    rng = np.random.default_rng(length)
    for _ in range(10):
        model = ChainCrf(tuple(rng.normal(size=3)), tuple(rng.normal(size=4).tolist()))
        features = rng.normal(size=(length, 3))
        best_labels = max(
            product((0, 1), repeat=length),
            key=lambda labels: score_label_sequence(model, features, labels),
        )
        assert tuple(model.decode(features)) == best_labels


def test_crf_fit_recovers_true_parameters():
    rng = np.random.default_rng(0)
    true_model = ChainCrf((2.0, -1.0), (0.5, -0.5, -0.5, 0.5))
    features = rng.normal(size=(1500, 4, 2))
    candidates = np.array(list(product((0, 1), repeat=4)))
    scores = np.array(
        [
            [
                score_label_sequence(true_model, sequence, labels)
                for labels in candidates
            ]
            for sequence in features
        ]
    )
    labels = candidates[(scores + rng.gumbel(size=scores.shape)).argmax(axis=1)]
    fitted = ChainCrf((0.0, 0.0), (0.0, 0.0, 0.0, 0.0)).fit(features, labels)
    assert (*fitted.weights, *fitted.transitions) == pytest.approx(
        (*true_model.weights, *true_model.transitions), abs=0.15
    )


def test_quality_counts_match_reference(spark):
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    expected = sort_rows(
        (doc_id, *reference_quality_counts(text)) for doc_id, text in DOCS
    )
    assert (
        collect_rows(
            assess_quality(create_documents_df(spark, DOCS)), "doc_id", *metric_columns
        )
        == expected
    )


def test_flags_menus_as_boilerplate_but_not_short_content_lines(spark):
    row = assess_quality(create_documents_df(spark, DOCS[1:2])).first()
    assert row.boilerplate_lines == [0, 1, 2, 9]
    assert row.kept and 0.8 < row.content_share < 1


def test_drops_only_low_quality_rows(spark):
    filtered_df = drop_low_quality(create_documents_df(spark, DOCS))
    assert [doc_id for (doc_id,) in collect_rows(filtered_df, "doc_id")] == [
        None,
        None,
        1,
        2,
        7,
        8,
        905,
        905,
        905,
        909,
    ]
    assert_conflicting_columns_unchanged(filtered_df)


def test_trained_model_matches_held_out_labels(spark, sample):
    docs_df, labels_df = (
        read_table(spark, sample, name) for name in ("documents", "labels")
    )
    model = fit_line_model(docs_df, labels_df.filter("doc_id % 2 = 0"))
    predictions_df = (
        assess_quality(docs_df, model)
        .filter("NOT base_failed")
        .join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
    )
    assert model != PRIOR_MODEL
    paragraph = " ".join(prose(1, 120).replace(".", "").split())
    edge_case_texts = [
        paragraph,
        fill(prose(2, 300), 72),
        f"{BOILERPLATE_TEXT}\n{paragraph}\n{BOILERPLATE_TEXT}",
    ]
    assert (
        drop_low_quality(
            create_documents_df(spark, list(enumerate(edge_case_texts))), model
        ).count()
        == 3
    )
    assert predictions_df.agg(avg(expr("int(kept = (quality = 1))"))).first()[0] >= 0.98


@pytest.mark.parametrize("labels", [[], [(909, 1), (1, None), (None, 0)]])
def test_fit_returns_prior_model_when_a_class_is_missing(spark, labels):
    assert (
        fit_line_model(
            create_documents_df(spark, DOCS),
            make_df(spark, labels, "doc_id long, quality int"),
        )
        == PRIOR_MODEL
    )


def test_empty_input_returns_no_rows(spark):
    assert assess_quality(create_documents_df(spark, [])).collect() == []
