"""Check license notice detection against a naive search, and SPDX expressions against hand-computed results."""

import random
import re

import pytest

from scanwise.llm.license_terms import evaluate_expression
from scanwise.llm.licenses import NOTICES, scan_licenses
from tests.llm.support import EDGE_CASE_ROWS, create_documents_df
from tests.support import sort_rows, collect_rows


@pytest.mark.parametrize(
    ("text", "expression", "restriction"),
    [
        ("mit", "mit", 0.2),
        ("gpl-2.0+ or mit */ int main", "gpl-2.0+ OR mit", 0.2),
        ("mit or gpl-3.0-only and agpl-3.0", "mit OR gpl-3.0-only AND agpl-3.0", 0.2),
        ("( mit or gpl-3.0 )and agpl-3.0.", "(mit OR gpl-3.0) AND agpl-3.0", 0.8),
        (
            "mit and gpl-2.0 with classpath-2.0",
            "mit AND gpl-2.0 WITH classpath-2.0",
            0.56,
        ),
        ("cc-by-nc-sa-4.0) and so on", "cc-by-nc-sa-4.0", 0.9),
        ("licenseref-ours\nor mit", "licenseref-ours", 0.75),
    ],
)
def test_evaluates_valid_expressions(text, expression, restriction):
    terms = evaluate_expression(text)
    assert (terms.expression, terms.restriction) == (
        expression,
        pytest.approx(restriction),
    )


@pytest.mark.parametrize(
    "text",
    [
        "",
        "or mit",
        "mit and",
        "(mit",
        "()",
        "(mit or )",
        "(a or b) with c",
        "a with b with c",
    ],
)
def test_malformed_expressions_return_none(text):
    assert evaluate_expression(text) is None


def test_handles_deeply_nested_expression():
    assert evaluate_expression("(" * 20_000 + "mit" + ")" * 20_000).licenses == {"mit"}


def test_finds_all_notice_occurrences(spark):
    rng = random.Random(2)
    fragments = [
        *NOTICES,
        "CC",
        "BY",
        "cc by cc by",
        "MIT",
        "licensed",
        "é",
        "_",
        "İ",
        "submit license",
    ]
    docs = [
        (n, "".join(f + rng.choice(" -\n.é") for f in rng.choices(fragments, k=30)))
        for n in range(60)
    ]
    docs += EDGE_CASE_ROWS

    def naive_search(text):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        phrases = (
            " ".join(words[n : n + k]) for n in range(len(words)) for k in range(1, 10)
        )
        return len(words), sorted(
            {(n // 9, phrase) for n, phrase in enumerate(phrases) if phrase in NOTICES}
        )

    actual = [
        (row.doc_id, row.n_words, [statement[:2] for statement in row.statements])
        for row in scan_licenses(create_documents_df(spark, docs)).collect()
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, *naive_search(text)) for doc_id, text in docs
    )


def test_restriction_combines_spdx_tags_and_notices(spark):
    docs = [
        (
            1,
            "é /* SPDX-License-Identifier: (GPL-2.0 WITH Linux-syscall-note) OR MIT */",
        ),
        (2, "# SPDX-License-Identifier: MIT\nAll rights reserved."),
        (3, "SPDX-License-Identifier: MIT AND\nSPDX-License-Identifier: 0BSD"),
        (4, "Under the Mozilla Public\nLicence or CC BY-SA."),
        (5, None),
        (6, "Creative Commons Attribution-Non-Commercial 3.0"),
        (7, "Creative Commons Attribution-NoDerivs 2.0"),
    ]
    assert collect_rows(
        scan_licenses(create_documents_df(spark, docs)),
        "doc_id",
        "labels",
        "restriction",
    ) == [
        (1, ["gpl", "mit"], 0.2),
        (2, ["mit", "proprietary"], 1.0),
        (3, ["0bsd", "malformed"], 0.75),
        (4, ["cc-by", "cc-by-sa", "mpl"], 0.6),
        (5, [], 0.0),
        (6, ["cc-by", "cc-by-nc"], 0.9),
        (7, ["cc-by", "cc-by-nd"], 0.85),
    ]


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(create_documents_df(spark, [])).collect() == []
