"""Finding benchmark items inside documents, with DataFrame functions only.

An item's containment in a document is the share of its distinct word shingles that the document has. Each
item is reduced to a bottom-k MinHash sketch, and a document holds any one of its values with a chance equal
to that containment, however long the document is (Broder, "On the resemblance and containment of
documents", 1997).

As in LSH Ensemble (Zhu et al., 2016), items are partitioned by size, and a partition's upper bound sets its
sketch length: longer than the number of shingles that a contaminated document may lack. So the search loses
no pair, and its few candidates are verified on the shingles' own words. The corpus is read twice, and its
texts are not shuffled.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    concat_ws,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    when,
    xxhash64,
)

from scanwise.llm.rows import (
    document_key,
    apply_bloom_filter,
    text_or_empty,
    unique_column_name,
)
from scanwise.operators.scale.joins import fits_broadcast, join_dimension
from scanwise.sources.scratch import materialize

_WORD = r"[\p{L}\p{M}\p{N}]+"

# Sketch values that a candidate must share at least, where the item has so many.
_SKETCH_MARGIN = 2


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    min_containment: float = 0.8,
) -> DataFrame:
    """``(doc_id, item_id, shared_shingles, item_shingles, containment)`` for each contained item.

    ``docs`` has ``doc_id`` and ``text``, and ``benchmark`` has ``item_id`` and ``text``. Words are runs of
    letters and digits in lower case, so punctuation and layout do not hide an item. A pair exactly at
    ``min_containment`` counts, and texts of any length are searched in full.

    A null or wordless text matches nothing. An item shorter than a shingle matches only a document of just
    the same words. Null ids are reported as null, and rows equal in id and text count once. Other columns
    are ignored, and an empty table on either side gives no rows.
    """
    return _find_contained_items(
        docs, benchmark, shingle_words, min_containment
    ).selectExpr(
        "doc.id AS doc_id",
        "item.id AS item_id",
        "shared AS shared_shingles",
        "size AS item_shingles",
        "shared / size AS containment",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    min_containment: float = 0.8,
) -> DataFrame:
    """The rows in which ``find_contamination`` finds nothing, repeats included, with all columns unchanged."""
    doc = unique_column_name(docs, "doc")
    found = _find_contained_items(docs, benchmark, shingle_words, min_containment)
    leaks = materialize(found.select(col("doc").alias(doc)).distinct())
    leaks = leaks.hint("broadcast" if fits_broadcast(leaks) else "shuffle_hash")
    return docs.withColumn(doc, document_key()).join(leaks, doc, "left_anti").drop(doc)


def _find_contained_items(
    docs: DataFrame, benchmark: DataFrame, shingle_words: int, min_containment: float
) -> DataFrame:
    if shingle_words < 1 or not 0 < min_containment <= 1:
        raise ValueError("shingle_words must be positive and min_containment in (0, 1]")
    texts = docs.select(document_key().alias("doc"), "text")
    items = benchmark.select(document_key("item_id").alias("item"), "text")
    item_shingles = materialize(
        _explode_shingles(items, "item", shingle_words).distinct()
    )
    sketches = materialize(
        _build_sketches(
            item_shingles, 1 - Fraction(min_containment).limit_denominator()
        )
    )

    probes = apply_bloom_filter(
        _explode_shingles(texts, "doc", shingle_words),
        col("hash"),
        sketches.select("hash"),
    )
    candidates = materialize(
        join_dimension(probes.select("doc", "hash").distinct(), sketches, ["hash"])
        .groupBy("doc", "item", "size", "may_lack", "sketch_size")
        .count()
        .filter("count >= sketch_size - may_lack")
        .select("doc", "item", "size", "may_lack")
    )

    suspects = apply_bloom_filter(
        texts, xxhash64("doc"), candidates.select(xxhash64("doc"))
    )
    present = apply_bloom_filter(
        _explode_shingles(suspects, "doc", shingle_words),
        col("hash"),
        item_shingles.select("hash"),
    )
    return (
        join_dimension(candidates, item_shingles.drop("hash"), ["item"], stored=True)
        .join(present.select("doc", "shingle").distinct(), ["doc", "shingle"])
        .groupBy("doc", "item", "size", "may_lack")
        .agg(F.count("*").alias("shared"))
        .filter("shared >= size - may_lack")
    )


def _explode_shingles(texts: DataFrame, key: str, shingle_words: int) -> DataFrame:
    """``(key, hash, shingle)`` for each place in each text. Exploding places keeps this in generated code."""
    words = regexp_extract_all(lower(text_or_empty()), lit(_WORD), 0)
    count = size("words")
    places = when(count > 0, sequence(lit(0), greatest(count - shingle_words, lit(0))))
    parts = [get("words", col("place") + step) for step in range(shingle_words)]
    return (
        texts.select(key, words.alias("words"))
        .withColumn("place", explode(places))
        .select(
            key, xxhash64(*parts).alias("hash"), concat_ws(" ", *parts).alias("shingle")
        )
    )


def _build_sketches(item_shingles: DataFrame, slack: Fraction) -> DataFrame:
    """Each item's least hashes, as many as its size partition needs; partitions end at powers of 2.

    Shingles that many items share, such as a question's stock phrase, come last. They would otherwise pair
    every document that has the phrase with all of those items.
    """
    sharing = materialize(
        item_shingles.groupBy("hash")
        .agg(F.count("*").alias("items"))
        .filter("items > 1")
    )
    item = Window.partitionBy("item")
    upper_bound = "shiftleft(1L, length(bin(size - 1)))"
    length = (
        f"{upper_bound} * {slack.numerator} div {slack.denominator} + {_SKETCH_MARGIN}"
    )
    return (
        join_dimension(item_shingles, sharing, ["hash"], "left", stored=True)
        .withColumn("size", F.count("*").over(item))
        .withColumn(
            "rank", row_number().over(item.orderBy(asc_nulls_first("items"), "hash"))
        )
        .withColumn("sketch_size", least("size", expr(length)))
        .withColumn(
            "may_lack", expr(f"size * {slack.numerator} div {slack.denominator}")
        )
        .filter("rank <= sketch_size")
        .select("hash", "item", "size", "may_lack", "sketch_size")
    )
