"""Detect overlap between queries to find work that could be shared."""

from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    col,
    collect_list,
    concat,
    desc,
    element_at,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from scanwise.functions import sql_text
from scanwise.functions.common import ceil_div
from scanwise.operators.scale.joins import join_dimension
from scanwise.operators.statements import statement_id, with_tables_read
from scanwise.sources.scratch import materialize

# Templates that share a trigram are compared in blocks of roughly this size, one task per block.
_TEMPLATES_PER_BLOCK = 1000


def find_shared_subqueries(statements: DataFrame, min_templates: int = 2) -> DataFrame:
    """Find subqueries and CTEs that appear in at least ``min_templates`` query templates of a dataset."""
    return (
        statements.filter(col("jobs") > 0)
        .withColumn("subquery", explode(sql_text.subqueries()))
        .groupBy("default_dataset", "subquery")
        .agg(
            F.count("*").alias("templates"),
            F.sum("jobs").alias("jobs"),
            F.sum("evidence_bytes").alias("evidence_bytes"),
        )
        .filter(col("templates") >= min_templates)
    )


def find_frequent_table_sets(
    statements: DataFrame, tables: DataFrame, min_jobs: int = 20, max_size: int = 4
) -> DataFrame:
    """Find sets of catalog tables that at least ``min_jobs`` successful jobs read together.

    Candidates grow one table at a time, Apriori-style, by merging two frequent sets of the same statement
    that differ only in their last table. This avoids enumerating every subset when a statement reads many
    tables. ``cohesion`` is a set's job count divided by that of its most-read member.
    ``tables`` must be materialized.
    """
    statement_cols = ["statement_id", "jobs", "evidence_bytes"]
    reads = with_tables_read(statements.filter(col("jobs") > 0)).select(
        statement_id(),
        "jobs",
        "evidence_bytes",
        explode("tables_read").alias("table_id"),
    )
    candidates = join_dimension(
        reads, tables.select("table_id"), ["table_id"]
    ).selectExpr(*statement_cols, "array(table_id) AS members", "0L AS top_reads")
    levels = []
    for size in range(1, max_size + 1):
        candidates = materialize(candidates)
        frequent_sets = materialize(
            candidates.groupBy("members")
            .agg(
                F.sum("jobs").alias("jobs"),
                F.sum("evidence_bytes").alias("evidence_bytes"),
                greatest(F.max("top_reads"), F.sum("jobs")).alias("top_reads"),
            )
            .filter(col("jobs") >= min_jobs)
        )
        levels.append(frequent_sets)
        frequent_lookup = frequent_sets.select("members", "top_reads")
        frequent_candidates = join_dimension(
            candidates.drop("top_reads"), frequent_lookup, ["members"], stored=True
        )
        candidates = _generate_candidate_sets(frequent_candidates, statement_cols, size)
    table_sets = reduce(DataFrame.unionByName, levels[1:])
    return table_sets.select(
        array_join("members", ",").alias("table_set"),
        F.size("members").alias("set_size"),
        "jobs",
        "evidence_bytes",
        (col("jobs") / col("top_reads")).alias("cohesion"),
    )


def find_similar_templates(
    statements: DataFrame, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Find template pairs in a dataset whose token trigrams have a Jaccard similarity of at least ``threshold``.

    The result is exact. Prefix filtering limits the comparisons: with trigrams ordered rarest first, two
    similar templates must share a trigram in their prefixes (Xiao et al., "Efficient Similarity Joins for
    Near Duplicate Detection", WWW 2008). Only these candidate pairs are verified on all their trigrams.
    """
    templates = materialize(
        statements.filter(
            (col("jobs") > 0) & col("default_dataset").isNotNull()
        ).select(
            "default_dataset",
            "fingerprint",
            sql_text.hash_token_trigrams().alias("triples"),
        )
    )
    pairs = _find_prefix_filter_candidates(templates, threshold)
    for side in "ab":
        side_templates = templates.toDF(
            "default_dataset", f"fingerprint_{side}", f"triples_{side}"
        )
        pairs = join_dimension(
            pairs, side_templates, ["default_dataset", f"fingerprint_{side}"]
        )
    intersection_size = F.size(array_intersect("triples_a", "triples_b"))
    union_size = F.size("triples_a") + F.size("triples_b") - intersection_size
    return pairs.filter(
        intersection_size >= _min_count_for_share(union_size, threshold)
    ).select(
        "default_dataset",
        "fingerprint_a",
        "fingerprint_b",
        (intersection_size / union_size).alias("similarity"),
    )


def _generate_candidate_sets(
    table_sets: DataFrame, statement_cols: list[str], size: int
) -> DataFrame:
    """Merge each pair of a statement's sets of ``size`` tables that differ only in their last table."""
    suffix = struct(element_at("members", -1).alias("table_id"), "top_reads")
    prefix_groups = table_sets.groupBy(
        *statement_cols, F.slice("members", 1, size - 1).alias("stem")
    ).agg(sort_array(collect_list(suffix)).alias("endings"))
    return (
        prefix_groups.select("*", posexplode("endings").alias("place", "one"))
        .withColumn(
            "other", explode(F.slice("endings", col("place") + 2, F.size("endings")))
        )
        .select(
            *statement_cols,
            concat("stem", array("one.table_id", "other.table_id")).alias("members"),
            greatest("one.top_reads", "other.top_reads").alias("top_reads"),
        )
    )


def _find_prefix_filter_candidates(
    templates: DataFrame, threshold: Fraction
) -> DataFrame:
    join_keys = ["default_dataset", "triple"]
    trigrams = templates.selectExpr(
        "default_dataset",
        "fingerprint",
        "size(triples) AS size",
        "explode(triples) AS triple",
    )
    frequencies = materialize(
        trigrams.groupBy(*join_keys).count().filter(col("count") > 1)
    )
    # "rest" counts a trigram and all more frequent ones: an upper bound on the overlap from that position on.
    frequency_window = Window.partitionBy("default_dataset", "fingerprint").orderBy(
        desc("count"), "triple"
    )
    prefix_trigrams = materialize(
        join_dimension(trigrams, frequencies, join_keys, stored=True)
        .withColumn("rest", row_number().over(frequency_window))
        .filter(col("rest") >= _min_count_for_share(col("size"), threshold))
    )

    overlap_ratio = threshold / (1 + threshold)
    num_blocks = ceil_div(col("count"), _TEMPLATES_PER_BLOCK)
    entry = struct("size", "fingerprint", "rest")
    index_side = prefix_trigrams.filter(
        col("rest") >= _min_count_for_share(col("size"), 2 * overlap_ratio)
    ).select(
        *join_keys,
        pmod(xxhash64("fingerprint"), num_blocks).alias("block"),
        entry.alias("small"),
    )
    probe_side = prefix_trigrams.select(
        *join_keys,
        explode(sequence(lit(0), num_blocks - 1)).alias("block"),
        entry.alias("large"),
    )
    min_overlap = _min_count_for_share(
        col("small.size") + col("large.size"), overlap_ratio
    )
    return (
        index_side.join(probe_side, [*join_keys, "block"])
        .filter(
            (col("small") < col("large"))
            & (least("small.rest", "large.rest") >= min_overlap)
        )
        .select(
            "default_dataset",
            least("small.fingerprint", "large.fingerprint").alias("fingerprint_a"),
            greatest("small.fingerprint", "large.fingerprint").alias("fingerprint_b"),
        )
        .distinct()
    )


def _min_count_for_share(count: Column, share: Fraction) -> Column:
    """Return ``ceil(count * share)``."""
    return ceil_div(count * share.numerator, share.denominator)
