"""Writer settings for persistent Parquet output."""

from pyspark.sql import DataFrame, DataFrameWriter

_CODEC_SETTING = "spark.sql.parquet.compression.codec"

# Keep row groups small: tasks read them whole, and highly compressed SQL text is expensive to process per megabyte.
_ROW_GROUP_BYTES = 16 << 20


def create_compressed_writer(df: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer that uses the session's configured codec, defaulting to Zstandard."""
    codec = df.sparkSession.conf.get(_CODEC_SETTING, None) or "zstd"
    return (
        df.write.format("parquet")
        .option("compression", codec)
        .option("parquet.block.size", _ROW_GROUP_BYTES)
    )
