"""Tests for report counts and digests on a small corpus. The credentials are synthetic test data."""

import os
import struct
from hashlib import sha256
from zlib import crc32

import pytest
import tokenizers

from scanwise.llm import jobs
from tests.llm.support import DOCUMENT_SCHEMA, prose
from tests.support import make_df, collect_rows

SHARED_PASSAGE = prose(1, 13)
TEXTS = [
    None,
    f"Token='{'ab' * 16}' AKIA{'Z' * 16}",
    "All rights reserved, but for CC BY-NC parts.\nSee the MIT License, and cc-by.",
    SHARED_PASSAGE,
    f"\tkept\r\n{SHARED_PASSAGE}  words\u00a0 too ",
]


def sha256_hex(text):
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": make_df(spark, enumerate(TEXTS), DOCUMENT_SCHEMA),
        "labels": make_df(spark, [], "doc_id long, quality int, toxic int"),
        "benchmark": make_df(spark, [(7, SHARED_PASSAGE)], "item_id long, text string"),
        "pages": make_df(
            spark, [(1, None, "<p>😀 &amp; x")], "page_id long, url string, html string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_simhash_groups(spark, corpus):
    actual = collect_rows(jobs.simhash_groups(spark, corpus))
    assert actual[0] == (0, "0" * 16, 0)
    assert all(
        fingerprint == f"{int(fingerprint, 16):016x}" for _, fingerprint, _ in actual
    )


def test_quality_report(spark, corpus):
    assert collect_rows(jobs.quality_report(spark, corpus))[0] == (
        0,
        0,
        0,
        0,
        0,
        0,
        True,
        False,
        0.0,
        0,
    )


def test_secret_report(spark, corpus):
    spans = "assign:0:39,hex:7:39,access:41:61"
    assert collect_rows(jobs.secret_report(spark, corpus))[:2] == [
        (0, 0, 0, 0, sha256_hex(""), ""),
        (1, 1, 1, 1, sha256_hex(spans), spans),
    ]


def test_license_report(spark, corpus):
    assert collect_rows(jobs.license_report(spark, corpus))[:3:2] == [
        (0, 0, 0, None, None, "", "", 0.0),
        (2, 16, 3, 5, 14, "cc-by,mit", "cc-by,cc-by-nc,mit,proprietary", 1.0),
    ]


def test_token_report(spark, corpus):
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{jobs.TOKENIZER_FILE}"
    )
    encoded = [reference_tokenizer.encode(text or "").ids for text in TEXTS]
    assert collect_rows(jobs.token_report(spark, corpus)) == [
        (
            n,
            len(ids),
            sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
            sha256_hex(TEXTS[n] or ""),
        )
        for n, ids in enumerate(encoded)
    ]


def test_benchmark_leaks(spark, corpus):
    assert collect_rows(jobs.benchmark_leaks(spark, corpus)) == [
        (3, 7, 9, 9, 1.0),
        (4, 7, 9, 9, 1.0),
    ]


def test_repeated_passage_report(spark, corpus):
    actual = collect_rows(jobs.repeated_passage_report(spark, corpus))
    assert [actual[0], *actual[3:]] == [
        (0, 0, 0, sha256_hex("")),
        (3, 13, 0, sha256_hex(SHARED_PASSAGE)),
        (4, 16, 13, sha256_hex("kept words\u00a0 too")),
    ]


def test_page_texts(spark, corpus):
    assert collect_rows(jobs.page_texts(spark, corpus)) == [(1, None, "😀 & x", 5)]


def test_toxicity_report(spark, corpus):
    expected = [(n, crc32(str(n).encode()) % 5 == 0, 0.0, 0) for n in range(len(TEXTS))]
    assert collect_rows(jobs.toxicity_report(spark, corpus)) == expected
