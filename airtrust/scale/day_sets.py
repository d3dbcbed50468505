"""Filter rows by location-day using a compact bitmap to avoid shuffling them.

A list of location-days is tiny in Parquet but takes on the order of a hundred bytes per entry as a hash table. A direct
join either broadcasts a table too large for the driver or shuffles and sorts all readings. The bitmap uses one bit
per day.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, expr

from airtrust.scale.joins import materialize_lookup


def _bitmap_bucket(date_col: str) -> Column:
    return expr(f"shiftright(unix_date({date_col}), 6)")


def _day_bitmask(date_col: str) -> Column:
    return expr(f"shiftleft(1L, unix_date({date_col}) & 63)")


@dataclass(frozen=True)
class DaySet:
    """A set of (``location_id``, date) pairs, stored in ``masks`` as one bitmap per location and 64-day bucket.

    ``day`` is the name of the date column.
    """

    masks: DataFrame
    day: str

    @classmethod
    def of(cls, df: DataFrame, date_col: str = "local_date") -> "DaySet":
        """Build a set from the location-days in ``df``. Duplicates are allowed, and null keys never match."""
        buckets = df.groupBy(
            col("location_id").alias("_location"),
            _bitmap_bucket(date_col).alias("_period"),
        )
        return cls(
            materialize_lookup(
                buckets.agg(bit_or(_day_bitmask(date_col)).alias("_days"))
            ),
            date_col,
        )

    def inside(self, df: DataFrame) -> DataFrame:
        return df.join(self.masks, self._matches(), "left_semi")

    def outside(self, df: DataFrame) -> DataFrame:
        return df.join(self.masks, self._matches(), "left_anti")

    def _matches(self) -> list[Column]:
        is_set = col("_days").bitwiseAND(_day_bitmask(self.day)) != 0
        return [
            col("location_id") == col("_location"),
            _bitmap_bucket(self.day) == col("_period"),
            is_set,
        ]
