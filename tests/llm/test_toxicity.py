"""Tests for text normalization, lexicon matching and training. Toxic terms and obfuscations are synthetic."""

import pytest

from scanwise.llm.folding import fold_text
from scanwise.llm.jobs import read_table, toxicity_report
from scanwise.llm.toxicity import Lexicon, fit_lexicon, score_toxicity
from tests.llm.support import EDGE_CASE_ROWS, create_documents_df, prose
from tests.support import make_df, collect_rows

LEXICON = Lexicon(
    {"dolt": 1.0, "numbskul*": 0.5, "numbskulls": 0.75, "trash": 0.25, "go away": 0.125}
)
LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.mark.parametrize(
    "disguised",
    ["SILLY ASS!", "5i11y a$$", "ѕіllу аѕѕ", "ｓｉｌｌｙ—4ss", "s!l\u200bly\nass###"],
)
def test_normalizes_obfuscated_text(disguised):
    assert fold_text(disguised) == fold_text("silly ass")


def test_normalization_preserves_numbers_and_accents():
    assert fold_text("Pay $455 in 2017, CAFÉ!!! now$$$") == "pay 455 in 2017 café now"


@pytest.mark.parametrize(
    ("text", "weights"),
    [
        ("D0LT, dolt", [1.0, 1.0]),
        ("doltish adolt", []),
        ("numbskullery numbskulls", [0.5, 0.75]),
        ("the trash can holds trash", [0.25]),
        ("go\naway", [0.125]),
    ],
)
def test_lexicon_handles_words_stems_phrases_and_exceptions(text, weights):
    assert [hit.weight for hit in LEXICON.hits(fold_text(text))] == weights


def test_score_decreases_with_length_and_is_half_at_threshold(spark):
    docs = [
        (1, "dolt " + "x " * 29),
        (2, "x " * 179 + "dolt"),
        (3, "x " * 99_979 + "dolt"),
    ]
    scored_df = score_toxicity(
        create_documents_df(spark, [*docs, *EDGE_CASE_ROWS]), LEXICON
    )
    assert collect_rows(scored_df.filter("score > 0"), "doc_id", "score") == [
        (1, pytest.approx(0.8)),
        (2, 0.5),
        (3, pytest.approx(1 / 501)),
    ]
    assert scored_df.filter("score = 0").count() == len(EDGE_CASE_ROWS)


def test_fit_lexicon_learns_terms_and_exceptions(spark):
    def make_text(seed, words):
        return f"{prose(seed, 30)} {words} {prose(seed + 1000, 30)}"

    docs = [
        *((n, make_text(n, "zorgle" + "d" * (n % 2))) for n in range(40)),
        *((n, make_text(0, f"zorgle {n}")) for n in range(-30, 0)),
        *((n, make_text(n, "zorgle pie")) for n in range(40, 44)),
        *((n, make_text(n, "")) for n in range(44, 300)),
    ]
    labels_df = make_df(
        spark,
        [
            *((n, int(n < 40)) for n in range(-30, 300)),
            (900, 1),
            (901, None),
            (None, 1),
        ],
        LABEL_SCHEMA,
    )
    lexicon = fit_lexicon(
        create_documents_df(spark, [*docs, *EDGE_CASE_ROWS]), labels_df
    )
    # Document 4 is the heavily duplicated toxic text with its toxic term removed.
    held_out_docs = [
        (1, make_text(500, "Z0RGLES")),
        (2, make_text(501, "zorgle pie")),
        (3, make_text(502, "")),
        (4, make_text(0, "")),
    ]
    assert collect_rows(
        score_toxicity(create_documents_df(spark, held_out_docs), lexicon).filter(
            "score >= 0.5"
        ),
        "doc_id",
    ) == [(1,)]


def test_held_out_accuracy(spark, sample):
    predictions_df = (
        toxicity_report(spark, sample)
        .filter("held_out")
        .join(read_table(spark, sample, "labels"), "doc_id")
    )
    outcomes = collect_rows(predictions_df, "toxic", "predicted")
    assert outcomes.count((1, 1)) >= 2 * outcomes.count((1, 0))
    assert outcomes.count((0, 1)) <= 0.02 * len(outcomes)


def test_handles_empty_labels_and_documents(spark):
    lexicon = fit_lexicon(
        create_documents_df(spark, []), make_df(spark, [], LABEL_SCHEMA)
    )
    assert collect_rows(
        score_toxicity(create_documents_df(spark, [(1, "dolt")]), lexicon), "score"
    ) == [(0.0,)]
    assert score_toxicity(create_documents_df(spark, []), LEXICON).collect() == []
