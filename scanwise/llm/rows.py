"""DataFrame helpers shared by the operators. None of them runs Python on the executors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    struct,
    xxhash64,
)

from scanwise.sources.scratch import materialize

# The Bloom filter is a table of at most 2 ** 20 64-bit words, regardless of the number of members.
_BLOOM_SLOT_BITS = 20
_BLOOM_PROBES = 3


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def text_or_empty(name: str = "text") -> Column:
    """Cast the column to string and replace nulls with the empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def document_key(id_column: str = "doc_id") -> Column:
    """Build a join key ``(id, text_hash)`` that distinguishes texts even when ids are null or duplicated."""
    return struct(
        col(id_column).alias("id"), xxhash64(text_or_empty()).alias("text_hash")
    )


def apply_bloom_filter(
    df: DataFrame, key_hash: Column, members: DataFrame
) -> DataFrame:
    """Keep the rows whose 64-bit ``key_hash`` may be in the single-column DataFrame ``members``.

    This is a blocked Bloom filter, applied before a shuffle. Its size is bounded, so it is safe to broadcast.
    The false positive rate rises beyond roughly ten million members, but there are no false negatives.
    """
    slot_col, mask_col, bits_col, hash_col = (
        unique_column_name(df, name) for name in ("slot", "mask", "bits", "hashed")
    )
    shifts = (_BLOOM_SLOT_BITS + 6 * probe for probe in range(_BLOOM_PROBES))
    probe_exprs = {
        slot_col: expr(f"{hash_col} & {2**_BLOOM_SLOT_BITS - 1}"),
        mask_col: expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright({hash_col}, {n}) & 63))" for n in shifts
            )
        ),
    }
    bloom_filter = (
        members.toDF(hash_col)
        .withColumns(probe_exprs)
        .groupBy(slot_col)
        .agg(bit_or(mask_col).alias(bits_col))
    )
    return (
        df.withColumn(hash_col, key_hash)
        .withColumns(probe_exprs)
        .join(broadcast(bloom_filter), slot_col)
        .filter(f"({bits_col} & {mask_col}) = {mask_col}")
        .drop(slot_col, mask_col, bits_col, hash_col)
    )


def sample_per_class(
    docs: DataFrame, labels: DataFrame, label_column: str, max_per_class: int
) -> DataFrame:
    """Return a stratified ``(text, label)`` sample of up to ``max_per_class`` documents per label (0 and 1).

    Sampling uses a hash of ``doc_id``, so it is deterministic. Only the sampled ids are broadcast, and no
    text is shuffled. Rows with a null id or label cannot be used for training and are excluded.
    """
    valid_labels = (
        labels.select("doc_id", col(label_column).cast("int").alias("label"))
        .dropna()
        .distinct()
    )
    negatives, positives = (
        valid_labels.filter(col("label") == value)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_per_class)
        for value in (0, 1)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    return texts.join(
        broadcast(materialize(negatives.union(positives))), "doc_id"
    ).select("text", "label")
