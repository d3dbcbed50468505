"""Rule-based alerts: a deterministic fallback that needs no fitted detector."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, when

from airtrust.functions.expressions import alias_columns
from airtrust.scale.ordering import add_row_numbers
from airtrust.schema import SCOPED_DAY_KEYS

ALERT_Z_THRESHOLD = 3.0

_RANK_PARTITION_KEYS = ["scope", "parameter"]
_BANDS_PER_DOUBLING = 4096
_POSITION_BITS = 8


def direction() -> Column:
    return when(col("z") > 0, "rise").otherwise("drop").alias("direction")


def rule_alerts(
    deviations: DataFrame, z_threshold: float = ALERT_Z_THRESHOLD
) -> DataFrame:
    """Return the station-days and region-days at least ``z_threshold`` standard deviations from their baseline.

    Data health is ignored, so faulty data also raises alerts.
    """
    return deviations.filter(F.abs("z") >= z_threshold).select(
        *SCOPED_DAY_KEYS, "level", "z", direction()
    )


def rank_by_deviation(alerts: DataFrame) -> DataFrame:
    """Add ``alert_rank`` within each scope and pollutant, ordered by descending absolute z-score."""
    return add_row_numbers(
        alerts,
        _RANK_PARTITION_KEYS,
        [-F.abs("z"), "scope_id", "local_date"],
        "alert_rank",
    )


def compute_global_ranks(alerts: DataFrame, all_alerts: DataFrame) -> DataFrame:
    """Return the keys of ``alerts`` with the ``alert_rank`` :func:`rank_by_deviation` assigns them in ``all_alerts``.

    Evaluation is lazy. Rows are range-partitioned into narrow bands of absolute z-score, then into cells of one value and
    a small ``scope_id`` range. A rank is the row count of preceding bands and cells plus the row number within the cell.
    """
    bucket_cols = alias_columns(
        band=f"-floor(log2(1 + abs(z)) * {_BANDS_PER_DOUBLING})",
        weakness="-abs(z)",
        places=f"shiftright(scope_id, {_POSITION_BITS})",
    )
    band_keys = [*_RANK_PARTITION_KEYS, "band"]
    cell_keys = [*_RANK_PARTITION_KEYS, "band", "weakness", "places"]
    all_df, target_df = (
        df.select(*SCOPED_DAY_KEYS, *bucket_cols) for df in (all_alerts, alerts)
    )

    def count_preceding_rows(
        group_keys: list[str], partition_keys: list[str], output_col: str
    ) -> DataFrame:
        window = Window.partitionBy(*partition_keys).orderBy(
            *group_keys[len(partition_keys) :]
        )
        return (
            all_df.groupBy(*group_keys)
            .count()
            .select(
                *group_keys,
                (F.sum("count").over(window) - col("count")).alias(output_col),
            )
        )

    rank_in_cell = row_number().over(
        Window.partitionBy(*cell_keys).orderBy("scope_id", "local_date")
    )
    return (
        all_df.join(target_df, cell_keys, "left_semi")
        .withColumn("in_cell", rank_in_cell)
        .join(target_df, SCOPED_DAY_KEYS, "left_semi")
        .join(count_preceding_rows(cell_keys, band_keys, "in_earlier_cells"), cell_keys)
        .join(
            count_preceding_rows(band_keys, _RANK_PARTITION_KEYS, "in_earlier_bands"),
            band_keys,
        )
        .select(
            *SCOPED_DAY_KEYS,
            *alias_columns(alert_rank="in_earlier_bands + in_earlier_cells + in_cell"),
        )
    )
