"""Score toxicity with a weighted lexicon, and fit that lexicon on labelled documents.

Text and lexicon entries are normalised by ``folding``, and an Aho-Corasick automaton matches all entries in
a single pass. The weights of hits outside exception phrases are summed and divided by the text length.
Scoring does not require a shuffle.
"""

import math
from bisect import bisect_right
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import accumulate
from typing import NamedTuple

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    concat,
    count_if,
    desc,
    explode,
    floor,
    left,
    lit,
    log2,
    sequence,
    split,
    substr,
    transform,
)
from xxhash import xxh3_64_intdigest

from scanwise.llm.folding import fold_text
from scanwise.llm.rows import sample_per_class, text_or_empty
from scanwise.llm.workers import with_computed_columns
from scanwise.operators.scale.ordered import get_first_per_key
from scanwise.sources.scratch import materialize

# Benign phrases containing a word that is often used as an insult.
COMMON_EXCEPTIONS = frozenset(
    {
        "garbage collection",
        "garbage collector",
        "trash can",
        "trash bin",
        "clown fish",
        "soap scum",
        "idiot proof",
    }
)

# Smoothing term added to the word count so that a single hit cannot dominate a very short text.
_LENGTH_PRIOR = 20

# Model assumptions: a toxic term's frequency ratio in toxic vs. clean text, and the 1-in-N prior of being toxic.
_RATE_RATIO = 100
_TERMS_PER_TOXIC_TERM = 10_000
_STEM_LENGTHS = (4, 12)
_SHINGLE_WORDS = 5
_MIN_EXCEPTION_DOCUMENTS = 2
_LEVELS_PER_DOUBLING = 8


class Hit(NamedTuple):
    """A lexicon match covering the word-aligned span ``[start, end)`` of a folded text."""

    start: int
    end: int
    weight: float


@dataclass(frozen=True)
class Lexicon:
    """Weighted words and phrases. An entry ending in ``*`` matches any word with that prefix.

    Hits inside one of the ``exceptions`` are ignored. ``threshold`` is the weight per word that maps to a
    score of 0.5.
    """

    weights: Mapping[str, float]
    exceptions: frozenset[str] = COMMON_EXCEPTIONS
    threshold: float = 0.005

    def hits(self, folded: str) -> list[Hit]:
        """Return the highest-weighted hit starting at each word, ignoring hits inside exception phrases."""
        if not self.weights:
            return []
        padded = f" {folded} "
        matches, exception_spans = [], []
        for end_index, (length, weight) in self._automaton.iter(padded):
            span = (end_index - length + 1, padded.index(" ", end_index) - 1)
            if weight is None:
                exception_spans.append(span)
            else:
                matches.append(Hit(*span, weight))
        exception_spans.sort()
        max_ends = [-1, *accumulate((end for _, end in exception_spans), max)]
        valid_hits = (
            hit
            for hit in matches
            if max_ends[bisect_right(exception_spans, (hit.start, math.inf))] < hit.end
        )
        return sorted(
            {
                hit.start: hit for hit in sorted(valid_hits, key=lambda hit: hit.weight)
            }.values()
        )

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        entries = [
            *sorted(self.weights.items(), key=lambda entry: entry[1]),
            *((e, None) for e in self.exceptions),
        ]
        for entry, weight in entries:
            if words := fold_text(entry):
                pattern = f" {words}" if entry.endswith("*") else f" {words} "
                automaton.add_word(pattern, (len(pattern), weight))
        automaton.make_automaton()
        return automaton


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add a ``score`` from 0 to 1 and the distinct folded ``toxic_terms`` found in each row's full ``text``.

    Only ``text`` affects the score, which is 0.5 at the lexicon's threshold and 0 for null or empty text.
    Duplicate rows get identical results, and empty input produces empty output. Existing columns with these
    names are overwritten; all other columns pass through unchanged, including nulls.
    """
    return with_computed_columns(
        docs,
        text_or_empty(),
        partial(_score_text, lexicon),
        "score double, toxic_terms array<string>",
    )


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    documents_per_class: int = 10_000,
    max_entries: int = 50_000,
) -> Lexicon:
    """Fit the weights, exceptions and threshold using ``labels(doc_id, toxic)``.

    Samples at most ``documents_per_class`` documents per label and deduplicates them by MinHash; otherwise
    every rare word in a heavily duplicated text would look toxic. The model keeps up to ``max_entries`` terms
    and up to ``max_entries`` learned exceptions, ranked by evidence. If either class is missing, the lexicon
    is empty and scores every text as 0.
    """
    raw_sample = sample_per_class(docs, labels, "toxic", documents_per_class)
    folded = with_computed_columns(
        raw_sample, col("text"), _fold_and_minhash, "text string, least long, most long"
    )
    sample = materialize(
        get_first_per_key(
            get_first_per_key(folded, ["label", "least"], "text"),
            ["label", "most"],
            "text",
        )
    )
    lexicon = Lexicon(_fit_term_weights(sample, max_entries))
    if not lexicon.weights:
        return lexicon
    lexicon = replace(
        lexicon,
        exceptions=COMMON_EXCEPTIONS | _fit_exceptions(sample, lexicon, max_entries),
    )
    return replace(lexicon, threshold=_fit_threshold(sample, lexicon))


def _fold_and_minhash(text: str) -> tuple[str, int, int]:
    """Return the folded text and two MinHash values: its minimum and maximum shingle hash."""
    folded = fold_text(text)
    words = folded.encode().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(_SHINGLE_WORDS, len(words))))
    )
    hashes = list(map(xxh3_64_intdigest, map(b" ".join, shingles))) or [0]
    return folded, min(hashes) >> 1, max(hashes) >> 1


def _hit_density(hits: Iterable[Hit], folded: str) -> float:
    return sum(hit.weight for hit in hits) / (folded.count(" ") + 1 + _LENGTH_PRIOR)


def _score_text(lexicon: Lexicon, text: str) -> tuple[float, list[str]]:
    folded = fold_text(text)
    hits = lexicon.hits(folded)
    density = _hit_density(hits, folded)
    return density / (density + lexicon.threshold), sorted(
        {folded[hit.start : hit.end] for hit in hits}
    )


def _label_counts() -> list[Column]:
    return [
        count_if(col("label") == 1).alias("toxic"),
        count_if(col("label") == 0).alias("clean"),
    ]


def _fit_term_weights(sample: DataFrame, max_entries: int) -> dict[str, float]:
    """Map words and stems to their posterior probability of being toxic, keeping those above 0.5.

    A stem is a prefix at which the observed words branch, so a single word never produces one.
    """
    occurrences = sample.select(
        "label", explode(array_distinct(split("text", " "))).alias("word")
    )
    word_counts = materialize(
        occurrences.filter("word != ''").groupBy("word").agg(*_label_counts())
    )
    toxic_total, clean_total = word_counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not (toxic_total and clean_total):
        return {}
    lengths = F.filter(
        sequence(*map(lit, _STEM_LENGTHS)), lambda length: length <= F.length("word")
    )
    stems = transform(lengths, lambda length: concat(left("word", length), lit("*")))
    # Log-likelihood ratio (toxic vs. ordinary term) contributed by one occurrence in a clean text.
    clean_llr = math.log(
        (toxic_total + clean_total) / (_RATE_RATIO * toxic_total + clean_total)
    )
    total_llr = (
        F.sum("toxic") * (clean_llr + math.log(_RATE_RATIO))
        + F.sum("clean") * clean_llr
    )
    log_odds = total_llr - math.log(_TERMS_PER_TOXIC_TERM)
    top_terms = (
        word_counts.withColumn("term", explode(array_append(stems, col("word"))))
        .withColumn("next", F.ascii(substr("word", F.length("term"))))
        .groupBy("term")
        .agg(
            log_odds.alias("log_odds"), (F.min("next") != F.max("next")).alias("forks")
        )
        .filter("forks OR NOT endswith(term, '*')")
        .filter("log_odds > 0")
        .orderBy(desc("log_odds"), "term")
        .limit(max_entries)
    )
    return {row.term: 1 / (1 + math.exp(-row.log_odds)) for row in top_terms.collect()}


def _fit_exceptions(
    sample: DataFrame, lexicon: Lexicon, max_entries: int
) -> frozenset[str]:
    """Return matched words, alone or with an adjacent word, found in multiple clean texts and no toxic ones."""
    contexts = with_computed_columns(
        sample,
        col("text"),
        partial(_extract_hit_contexts, lexicon),
        "phrases array<string>",
    )
    benign_phrases = (
        contexts.select("label", explode("phrases").alias("phrase"))
        .groupBy("phrase")
        .agg(*_label_counts())
        .filter(f"toxic = 0 AND clean >= {_MIN_EXCEPTION_DOCUMENTS}")
        .orderBy(desc("clean"), "phrase")
        .limit(max_entries)
    )
    return frozenset(row.phrase for row in benign_phrases.collect())


def _extract_hit_contexts(lexicon: Lexicon, folded: str) -> tuple[list[str]]:
    phrases, padded = set(), f"{folded}  "
    for start, end, _ in lexicon.hits(folded):
        prev_word_start = folded.rfind(" ", 0, max(start - 1, 0)) + 1
        next_word_end = padded.index(" ", end + 1)
        phrases.update(
            (
                folded[start:end],
                folded[prev_word_start:end],
                folded[start:next_word_end],
            )
        )
    return (list(phrases),)


def _fit_threshold(sample: DataFrame, lexicon: Lexicon) -> float:
    """Search a log-scale grid for the threshold with the fewest misclassifications, taking the median on ties."""
    densities = with_computed_columns(
        sample,
        col("text"),
        lambda folded: (_hit_density(lexicon.hits(folded), folded),),
        "density double",
    )
    level = floor(log2("density") * _LEVELS_PER_DOUBLING).alias("level")
    histogram = (
        densities.filter("density > 0").groupBy(level).agg(*_label_counts()).collect()
    )
    levels = [row.level for row in histogram]
    if not levels:
        return lexicon.threshold
    cutoffs = range(min(levels) - 2 * _LEVELS_PER_DOUBLING, max(levels) + 1)
    errors = {
        cutoff: sum(
            row.clean if row.level >= cutoff else row.toxic for row in histogram
        )
        for cutoff in cutoffs
    }
    best_cutoffs = [
        cutoff for cutoff in cutoffs if errors[cutoff] == min(errors.values())
    ]
    return 2 ** (best_cutoffs[len(best_cutoffs) // 2] / _LEVELS_PER_DOUBLING)
