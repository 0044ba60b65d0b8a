"""Gap-based sessionization without sorting all of a key's events in one task.

Time is split into buckets as wide as the session gap. All events that start in one bucket belong to the
same session, so each bucket is pre-aggregated before the shuffle. The window then processes one row per
bucket, so its size is bounded by the time range regardless of how many events the key has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from scanwise.functions.times import SECOND, floor_time, micros_between


def time_bucket(timestamp_column: str, gap_seconds: int) -> Column:
    """Return the time bucket column ``cell`` to group by before calling ``with_session_start``."""
    return floor_time(col(timestamp_column), max(gap_seconds * SECOND, 1)).alias("cell")


def with_session_start(
    buckets: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Add ``session_start`` to rows of ``(keys, cell, first_ts, last_ts)``.

    A bucket starts a new session if it begins more than ``gap_seconds`` after all preceding events have ended.
    """
    window = Window.partitionBy(*keys).orderBy("cell")
    previous_end_ts = F.max("last_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = (
        micros_between(previous_end_ts, col("first_ts")) <= gap_seconds * SECOND
    )
    boundaries_df = buckets.withColumn(
        "session_start", when(is_within_gap, None).otherwise(col("first_ts"))
    )
    return boundaries_df.withColumn(
        "session_start", F.max("session_start").over(window)
    )
