"""Compare sketch-based estimates with exact results."""

import numpy as np
import pandas as pd

from airtrust.queries import health
from tests.compare import connect_duckdb, query_expected_rows


def load_monthly_readings(data_dir) -> pd.DataFrame:
    readings = query_expected_rows("usable_readings", data_dir).to_pandas()
    providers = pd.read_parquet(
        f"{data_dir}/stations.parquet", columns=["location_id", "provider"]
    )
    readings["month_start"] = [day.replace(day=1) for day in readings["local_date"]]
    return readings.merge(providers, how="left").fillna({"provider": ""})


def test_approx_quantile_rank_error_is_within_tolerance(spark, dirty_data):
    monthly_groups = load_monthly_readings(dirty_data).groupby(
        ["parameter", "month_start"]
    )["value"]
    estimates = health.approx_value_quantiles(spark, dirty_data).collect()
    assert len(estimates) == 6 * len(monthly_groups)
    for parameter, month, percentile, count, estimate in estimates:
        values = monthly_groups.get_group((parameter, month))
        assert count == len(values)
        assert (values < estimate).sum() <= (percentile / 100 + 0.002) * count + 1
        assert (values <= estimate).sum() >= (percentile / 100 - 0.002) * count - 1


def test_approx_coverage_is_within_three_percent(spark, dirty_data):
    with connect_duckdb(dirty_data) as connection:
        exact = connection.sql("""
            SELECT parameter, date_trunc('week', local_date)::DATE, count(*), count(DISTINCT location_id),
                   count(DISTINCT (location_id, sensor_id)) FILTER (sensor_id IS NOT NULL),
                   count(DISTINCT (location_id, sensor_id, datetime_utc))
                       FILTER (sensor_id IS NOT NULL AND datetime_utc IS NOT NULL)
            FROM measurements WHERE parameter IS NOT NULL GROUP BY ALL ORDER BY ALL
        """).fetchall()
    estimated = sorted(health.approx_network_coverage(spark, dirty_data).collect())
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    np.testing.assert_allclose(
        [row[3:] for row in estimated], [row[3:] for row in exact], rtol=0.03
    )


def test_approx_provider_drift_is_within_absolute_tolerance(spark, dirty_data):
    monthly_groups = load_monthly_readings(dirty_data).groupby(
        ["provider", "parameter", "month_start"]
    )["value"]
    samples = {key: np.sort(values) for key, values in monthly_groups}
    exact = {}
    for (provider, parameter, month), current in samples.items():
        baseline = samples.get(
            (provider, parameter, (month - pd.DateOffset(months=1)).date())
        )
        if baseline is not None:
            cdfs = [
                np.searchsorted(sample, np.r_[baseline, current], "right") / len(sample)
                for sample in (baseline, current)
            ]
            exact[provider, parameter, month] = (
                len(baseline),
                len(current),
                np.abs(cdfs[0] - cdfs[1]).max(),
            )
    drift_rows = health.approx_provider_drift(spark, dirty_data).collect()
    estimated = {(row[0] or "", *row[1:3]): row[3:] for row in drift_rows}
    assert estimated.keys() == exact.keys()
    np.testing.assert_allclose(
        [estimated[key] for key in exact], list(exact.values()), rtol=0, atol=0.01
    )
