"""The processing scope of a job: which dates, stations and regions it covers."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_sub, expr

_SCOPE_KEYS = ["scope", "scope_id"]
_DATE_RANGE_COLUMNS = ["first_day", "last_day"]


@dataclass(frozen=True)
class Focus:
    """A processing scope whose ``days`` determine which partitions are read.

    The optional ``reach`` narrows it to the stations and regions listed by ``scope`` and ``scope_id``, each with its
    own ``first_day`` to ``last_day`` range. Both endpoints must be in ``days``. In a large network some station always
    has a late file, and this avoids reprocessing those past days for every other station.
    """

    days: Collection[date | str]
    reach: DataFrame | None = None

    @classmethod
    def between(cls, start: date, end: date) -> "Focus":
        return cls(
            {start + timedelta(days=offset) for offset in range((end - start).days + 1)}
        )

    @property
    def locations(self) -> DataFrame:
        """The stations in ``reach`` and their date ranges, keyed by ``location_id``."""
        return self.reach.filter("scope = 'station'").select(
            col("scope_id").alias("location_id"), *_DATE_RANGE_COLUMNS
        )

    def looking_back(self, days: int) -> "Focus":
        """Return a copy extended by a lookback window of ``days`` days before each date."""
        dates = {
            date.fromordinal(max(day.toordinal() - lag, 1))
            for day in self.days
            for lag in range(days + 1)
        }
        reach = (
            None
            if self.reach is None
            else self.reach.withColumn("first_day", date_sub("first_day", days))
        )
        return Focus(dates, reach)

    def inside(self, df: DataFrame, date_col: str = "local_date") -> DataFrame:
        """Filter station or alert rows to those in scope."""
        filtered_df = df.filter(
            col(date_col).cast("string").isin(set(map(str, self.days)))
        )
        return (
            filtered_df
            if self.reach is None
            else self._matched(filtered_df, date_col, "left_semi")
        )

    def beyond_reach(self, df: DataFrame, date_col: str = "local_date") -> DataFrame:
        return self._matched(df, date_col, "left_anti")

    def _matched(self, df: DataFrame, date_col: str, how: str) -> DataFrame:
        keys, ranges = (
            (["location_id"], self.locations)
            if "location_id" in df.columns
            else (_SCOPE_KEYS, self.reach)
        )
        key_conditions = [col(key) == col(f"reached_{key}") for key in keys]
        ranges = ranges.withColumnsRenamed({key: f"reached_{key}" for key in keys})
        return df.join(
            ranges,
            [*key_conditions, col(date_col).between(*map(col, _DATE_RANGE_COLUMNS))],
            how,
        )

    def gap_of(self, date_expr: str) -> Column:
        """Return a gap ID for the out-of-scope date given by the SQL expression ``date_expr``.

        Dates share an ID when no in-scope date lies between them. If ``reach`` is set, the rows must include their
        station's ``first_day`` and ``last_day``.
        """
        days = set(self.days)
        range_starts = ", ".join(
            f"DATE '{day}'" for day in days if day - timedelta(days=1) not in days
        )
        gap_sql = f"size(filter(array({range_starts}), start -> start < {date_expr}))"
        case_sql = f"CASE WHEN {date_expr} < first_day THEN -1 WHEN {date_expr} > last_day THEN -2 ELSE {gap_sql} END"
        return expr(gap_sql if self.reach is None else case_sql)
