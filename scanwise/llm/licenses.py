"""License statement detection in documents.

One Aho-Corasick automaton matches all notice phrases and SPDX identifier tags in a single pass over a
document's words, ignoring punctuation and line breaks between them. The expression after a tag is evaluated
by ``license_terms``. No shuffle is required.
"""

import re
from collections.abc import Iterator, Mapping
from functools import cache, partial
from typing import NamedTuple

import ahocorasick
from pyspark.sql import DataFrame

from scanwise.llm.license_terms import (
    RESTRICTION_SCORES,
    UNKNOWN_RESTRICTION,
    evaluate_expression,
    get_license_family,
    restriction,
)
from scanwise.llm.rows import text_or_empty
from scanwise.llm.workers import with_computed_columns

# Maps each notice phrase, as lowercase words, to its license family.
NOTICES = {
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu library general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "apache license": "apache",
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc": "cc-by-nc",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution share alike": "cc-by-sa",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noderivs": "cc-by-nd",
    "creative commons attribution no derivatives": "cc-by-nd",
    "creative commons attribution no derivative works": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution non commercial": "cc-by-nc",
    "cc0 1 0": "cc0",
    "released into the public domain": "public-domain",
    "dedicated to the public domain": "public-domain",
    "all rights reserved": "proprietary",
}
IDENTIFIER_TAG = "spdx license identifier"
MALFORMED = "malformed"

_WORD = re.compile(r"[0-9a-z\x80-\xff]+")
_WORD_SEPARATOR_TABLE = bytes(
    byte if _WORD.match(chr(byte)) else ord(" ") for byte in range(256)
)
_LICENSE_FIELDS = (
    "n_words long, "
    "statements array<struct<word long, phrase string, labels array<string>, "
    "restriction double, expression string>>, "
    "labels array<string>, restriction double"
)


class LicenseStatement(NamedTuple):
    """A notice phrase or SPDX tag starting at the zero-based index ``word``. Only tags have an ``expression``."""

    word: int
    phrase: str
    labels: list[str]
    restriction: float
    expression: str | None = None


def scan_licenses(
    docs: DataFrame, policy: Mapping[str, float] = RESTRICTION_SCORES
) -> DataFrame:
    """Scan each row's full ``text`` for license statements and add the following columns.

    ``n_words``      number of runs of digits, letters and non-ASCII characters; only A to Z are lowercased
    ``statements``   every ``LicenseStatement``, sorted by word index and phrase, including overlapping matches
    ``labels``       sorted distinct license families; an unparseable tag is labelled ``malformed``
    ``restriction``  maximum score under ``policy``, since all statements apply; 0 if there are none

    Null or empty text has no words or statements. Rows are processed independently, so duplicate rows get
    identical results and empty input yields empty output. Existing columns with these names are overwritten;
    all other columns pass through unchanged, including nulls.
    """
    return with_computed_columns(
        docs,
        text_or_empty().cast("binary"),
        partial(_scan, dict(policy)),
        _LICENSE_FIELDS,
    )


@cache
def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase, label in {**NOTICES, IDENTIFIER_TAG: None}.items():
        for spelling in (phrase, phrase.replace("license", "licence")):
            automaton.add_word(f" {spelling} ", (spelling, label))
    automaton.make_automaton()
    return automaton


def _find_phrase_matches(
    words: list[bytes],
) -> Iterator[tuple[int, int, str, str | None]]:
    """Yield the first word index, last word index, phrase and label of each match."""
    padded_text = f" {b' '.join(words).decode('latin-1')} "
    last_word, prev_end = -1, 0
    for end, (phrase, label) in _automaton().iter(padded_text):
        last_word = last_word + padded_text.count(" ", prev_end, end)
        prev_end = end
        yield last_word - phrase.count(" "), last_word, phrase, label


def _scan(policy: Mapping[str, float], text: bytes) -> tuple:
    lowercase_text = text.lower()
    words = lowercase_text.translate(_WORD_SEPARATOR_TABLE).split()
    statements, tags = [], []
    for first_word, last_word, phrase, label in _find_phrase_matches(words):
        if label:
            statements.append(
                LicenseStatement(
                    first_word, phrase, [label], restriction(label, policy)
                )
            )
        else:
            tags.append((first_word, last_word, phrase))
    if tags:
        statements += _parse_spdx_tags(policy, lowercase_text.decode("latin-1"), tags)
    labels = sorted({label for statement in statements for label in statement.labels})
    return (
        len(words),
        sorted(statements),
        labels,
        max((statement.restriction for statement in statements), default=0.0),
    )


def _parse_spdx_tags(
    policy: Mapping[str, float], text: str, tags: list[tuple]
) -> Iterator[LicenseStatement]:
    """Parse the expression after each SPDX tag's colon, reading no further than the next tag."""
    spans = [word.span() for word in _WORD.finditer(text)]
    end_offsets = [*(spans[first_word][0] for first_word, _, _ in tags[1:]), len(text)]
    for (first_word, last_word, phrase), end in zip(tags, end_offsets, strict=True):
        if terms := evaluate_expression(
            text[spans[last_word][1] : end].lstrip(" \t:=\"'"), policy
        ):
            labels = sorted(
                {
                    get_license_family(identifier, policy)
                    for identifier in terms.licenses
                }
            )
            yield LicenseStatement(
                first_word, phrase, labels, terms.restriction, terms.expression
            )
        else:
            yield LicenseStatement(first_word, phrase, [MALFORMED], UNKNOWN_RESTRICTION)
