"""Document quality filtering based on document-level rules and the share of text in content lines.

A conditional random field (CRF) labels each line as content or boilerplate, so a short line's label also
depends on its neighbours. Scoring takes a single pass over the texts and needs no shuffle.
"""

import re
import string
from collections import Counter
from functools import partial
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from xxhash import xxh32_intdigest

from scanwise.llm.crf import ChainCrf
from scanwise.llm.rows import sample_per_class, text_or_empty, unique_column_name
from scanwise.llm.workers import with_computed_columns

# Line features, each in [0, 1], and their weights before training. Positive weights favour content.
PRIOR_WEIGHTS = {
    "constant": -1.0,
    "length": 4.0,
    "whole_sentence": 1.5,
    "symbols": -14.0,
    "exclamations": -4.0,
    "capitals": -6.0,
    "digits": -6.0,
    "duplicate": -2.0,
    "repeats": -4.0,
    "notice": -6.0,
}
PRIOR_MODEL = ChainCrf(
    tuple(PRIOR_WEIGHTS.values()), transitions=(0.5, -0.5, -0.5, 0.5)
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_QUALITY_FIELDS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, content_share double, boilerplate_lines array<int>"
)

_REPEAT_WINDOW = 3
_FULL_LINE_WORDS = 20
_RUN_LINES = 4
_SEQUENCE_LINES = 16
_SENTENCE_ENDS = tuple(end.encode() for end in '.?!"”»。')
_NOTICE = re.compile(
    rb"cookie|all rights reserved|privacy policy|terms of (?:use|service)|subscribe|sign (?:in|up)|log in"
    rb"|click here|read more|share this|enable javascript"
)

# Bytes grouped by character class. Any unlisted byte is the first byte of an "other" character.
_BYTE_CLASSES = {
    "other": b"",
    "uncounted": string.whitespace.encode() + bytes(range(0x80, 0xC0)),
    "symbols": b"#*$%&|<>",
    "exclamations": b"!",
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
}
_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_BYTE_CLASSES.values())
            if byte in members
        ),
        0,
    )
    for byte in range(256)
)


class LineStats:
    """Statistics for each non-blank line of a UTF-8 text. Words are split on ASCII whitespace."""

    def __init__(self, text: bytes):
        tokenized = [
            (n, line, words)
            for n, line in enumerate(text.split(b"\n"))
            if (words := line.split())
        ]
        line_numbers, self._lines, self._words = (
            zip(*tokenized) if tokenized else ((), (), ())
        )
        self.numbers = np.array(line_numbers, np.int32)
        self.words = np.array([len(words) for words in self._words], np.int64)
        first_seen: dict[bytes, int] = {}
        self.duplicate = np.array(
            [first_seen.setdefault(line, n) != n for n, line, _ in tokenized], bool
        )

        line_indices = np.arange(len(tokenized))
        is_repeated = _repeated_window_mask(list(chain.from_iterable(self._words)))
        self.repeats = np.bincount(
            np.repeat(line_indices, self.words)[is_repeated], minlength=len(tokenized)
        )

        n_classes = len(_BYTE_CLASSES)
        bins = np.repeat(line_indices * n_classes, [len(line) for line in self._lines])
        bins += np.frombuffer(b"".join(self._lines).translate(_BYTE_TO_CLASS), np.uint8)
        counts = np.bincount(bins, minlength=len(tokenized) * n_classes).reshape(
            -1, n_classes
        )
        self.sorts = dict(zip(_BYTE_CLASSES, counts.T, strict=True))
        self.chars = counts.sum(axis=1) - self.sorts["uncounted"]

    def features(self) -> np.ndarray:
        """Return the feature matrix, with one row per line and columns in ``PRIOR_WEIGHTS`` order.

        Each row is scaled by the square root of the line length, so long lines are labelled mostly by their
        own features and short lines mostly by their neighbours.
        """
        chars = np.maximum(self.chars, 1)
        raw_features = {
            "constant": np.ones(len(chars)),
            "length": self.words / _FULL_LINE_WORDS,
            "whole_sentence": [
                len(words) >= _FULL_LINE_WORDS or words[-1].endswith(_SENTENCE_ENDS)
                for words in self._words
            ],
            "symbols": self.sorts["symbols"] / self.words,
            "exclamations": self.sorts["exclamations"] / self.words,
            "capitals": self.sorts["capitals"] / chars,
            "digits": self.sorts["digits"] / chars,
            "duplicate": self.duplicate,
            "repeats": self.repeats / self.words,
            "notice": [
                len(words) < _FULL_LINE_WORDS and bool(_NOTICE.search(line.lower()))
                for line, words in zip(self._lines, self._words, strict=True)
            ],
        }
        clipped = np.minimum(
            np.array([raw_features[name] for name in PRIOR_WEIGHTS], float), 1
        )
        return (clipped * np.sqrt(raw_features["length"])).T


def assess_quality(
    docs: DataFrame, model: ChainCrf = PRIOR_MODEL, min_content_share: float = 0.5
) -> DataFrame:
    """Add quality metrics and pass/fail flags computed from the full ``text`` of each row.

    ``n_words``, ``word_chars``  number of words, and of code points in those words
    ``n_symbols``                number of characters in ``#*$%&|<>``
    ``n_dup_lines``              number of non-blank lines that duplicate an earlier line
    ``n_repeat_words``           number of words covered by a trigram that occurs more than once
    ``base_failed``              true if there are fewer than 50 words, or over half are in repeated trigrams
    ``boilerplate_lines``        zero-based numbers of the lines that ``model`` labels as boilerplate
    ``content_share``            fraction of ``word_chars`` in content lines
    ``kept``                     true if the base rules pass and ``content_share >= min_content_share``

    Null or empty text has all counts 0 and is not kept. Rows are scored independently, so duplicate rows
    get identical results and empty input gives empty output. Existing columns with these names are
    overwritten; all other columns pass through unchanged, including nulls.
    """
    assess = partial(_assess_text, model, min_content_share)
    return with_computed_columns(
        docs, text_or_empty().cast("binary"), assess, _QUALITY_FIELDS
    )


def drop_low_quality(
    docs: DataFrame, model: ChainCrf = PRIOR_MODEL, min_content_share: float = 0.5
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, preserving every input column regardless of its name."""
    row_col = unique_column_name(docs, "row")
    assessed = assess_quality(
        docs.select(struct("*").alias(row_col), "text"), model, min_content_share
    )
    return assessed.filter("kept").select(f"{row_col}.*")


def fit_line_model(
    docs: DataFrame, labels: DataFrame, documents_per_class: int = 2000
) -> ChainCrf:
    """Train the CRF from ``labels(doc_id, quality)`` on up to ``documents_per_class`` documents per label.

    A few consecutive lines are sampled from each document and inherit its label. The samples are
    concatenated in random order, so training sequences switch between content and boilerplate as mixed pages
    do. Parameters that the labels do not determine keep their ``PRIOR_MODEL`` values. Returns
    ``PRIOR_MODEL`` unless both labels are present.
    """
    sample = sample_per_class(docs, labels, "quality", documents_per_class)
    line_samples = with_computed_columns(
        sample,
        col("text").cast("binary"),
        _sample_line_features,
        "draw long, run array<double>",
    )
    rows = (
        line_samples.select("draw", "label", "run")
        .orderBy("draw", "label")
        .limit(2 * documents_per_class)
        .collect()
    )
    n_features = len(PRIOR_WEIGHTS)
    line_labels = np.repeat(
        [row.label for row in rows], [len(row.run) // n_features for row in rows]
    )
    n_lines = len(line_labels) // _SEQUENCE_LINES * _SEQUENCE_LINES
    if len(set(line_labels[:n_lines])) < 2:
        return PRIOR_MODEL
    features = np.concatenate([row.run for row in rows])[
        : n_lines * n_features
    ].reshape(-1, _SEQUENCE_LINES, n_features)
    return PRIOR_MODEL.fit(features, line_labels[:n_lines].reshape(-1, _SEQUENCE_LINES))


def _repeated_window_mask(words: list[bytes]) -> np.ndarray:
    windows = list(zip(*(words[offset:] for offset in range(_REPEAT_WINDOW))))
    window_counts = Counter(windows)
    if len(window_counts) == len(windows):
        return np.zeros(len(words), bool)
    is_repeated = (
        np.fromiter(map(window_counts.get, windows), np.int64, len(windows)) > 1
    )
    return np.convolve(is_repeated, np.ones(_REPEAT_WINDOW, bool))


def _assess_text(model: ChainCrf, min_content_share: float, text: bytes) -> tuple:
    stats = LineStats(text)
    per_line_counts = (
        stats.words,
        stats.chars,
        stats.sorts["symbols"],
        stats.duplicate,
        stats.repeats,
    )
    n_words, n_chars, n_symbols, n_dup_lines, n_repeat_words = (
        int(counts.sum()) for counts in per_line_counts
    )
    base_failed = (
        n_words < MIN_WORDS or 100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    is_content = model.decode(stats.features())
    content_share = int(stats.chars[is_content].sum()) / max(n_chars, 1)
    passed = not base_failed and content_share >= min_content_share
    return (
        n_words,
        n_chars,
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        base_failed,
        passed,
        content_share,
        stats.numbers[~is_content],
    )


def _sample_line_features(text: bytes) -> tuple[int, np.ndarray]:
    features = LineStats(text).features()
    text_hash = xxh32_intdigest(text)
    start = text_hash % max(len(features) - _RUN_LINES + 1, 1)
    return text_hash, features[start : start + _RUN_LINES].ravel()
