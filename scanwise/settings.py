"""The reference time and thresholds used to generate recommendations."""

from dataclasses import dataclass
from datetime import datetime, timedelta

GIB = 2**30

# Jobs never read the system clock, so runs are reproducible. Pass ``as_of`` to override this default.
DEFAULT_AS_OF = datetime(2024, 1, 31)


@dataclass(frozen=True)
class Settings:
    """Parameters for the recommendation rules.

    Attributes:
        as_of: Reference time for the recommendations, as a timezone-naive UTC datetime.
        recent_days: Lookback window in days. A table read within this window counts as in use.
        min_bytes: Minimum table size for a partitioning or clustering recommendation.
        max_cluster_columns: Maximum number of clustering columns to recommend for a table.
        ttl_seconds: Assumed time to live of a cached query result.
        min_repeats: Minimum number of repeats for a query result to be worth caching.
    """

    as_of: datetime = DEFAULT_AS_OF
    recent_days: int = 30
    min_bytes: int = GIB
    max_cluster_columns: int = 4
    ttl_seconds: int = 3600
    min_repeats: int = 3

    @property
    def recent_since(self) -> datetime:
        """The start of the lookback window, which ends at ``as_of`` (exclusive)."""
        return self.as_of - timedelta(days=self.recent_days)


DEFAULTS = Settings()
