"""Test physical plan properties that affect performance at scale but are not visible in query results."""

import re

import pytest
from pyspark.sql import DataFrame

from airtrust.operators import levels, readings, stuck
from airtrust.queries.context import load_analysis, load
from airtrust.scale.joins import broadcast_if_small
from airtrust.scale.scratch import materialize


def explain_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def get_plan_operators(df: DataFrame) -> list[str]:
    """Return the physical plan's operator names in bottom-up order, starting from the scans."""
    return re.findall(r"^\(\d+\) (\w+)", explain_plan(df), re.MULTILINE)


@pytest.fixture
def without_broadcasts(spark):
    """Return a session with automatic broadcast joins disabled, to simulate planning for large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def test_station_levels_push_down_filters_and_preaggregate_before_single_shuffle(
    spark, tiny_data
):
    levels_df = levels.station_levels(load(spark, tiny_data, "measurements"))
    assert re.search(
        r"PushedFilters: .*In\(parameter.*EqualTo\(unit", explain_plan(levels_df)
    )
    assert "location_name" not in explain_plan(levels_df)
    operators = get_plan_operators(levels_df)
    assert (
        operators.count("Exchange") == 1
        and operators[operators.index("Exchange") - 1] == "HashAggregate"
    )


def test_fusion_plan_has_no_broadcast_python_udf_or_single_partition(
    without_broadcasts, tiny_data
):
    plan = explain_plan(load_analysis(without_broadcasts, tiny_data).fused)
    assert not re.search("Broadcast|Cartesian|Python|SinglePartition", plan)
    assert plan.count("measurements.parquet") == 1


def test_partial_runs_shuffle_once_when_each_sensor_fits_in_one_task(spark, tiny_data):
    assert (
        get_plan_operators(
            stuck.partial_runs(load(spark, tiny_data, "measurements"))
        ).count("Exchange")
        == 1
    )


def test_skewed_sensor_day_is_deduplicated_before_first_shuffle(
    with_task_rows, tiny_data, monkeypatch
):
    materialized_plans = []
    monkeypatch.setattr(
        readings,
        "materialize",
        lambda df: materialized_plans.append(get_plan_operators(df)) or materialize(df),
    )
    stuck.partial_runs(load(with_task_rows(500), tiny_data, "measurements"))
    assert materialized_plans[-1].index("HashAggregate") < materialized_plans[-1].index(
        "Exchange"
    )


def test_broadcasts_only_tables_known_to_be_small(spark, without_broadcasts):
    def get_join_operators(session, max_rows):
        return get_plan_operators(
            session.range(10**10).join(
                broadcast_if_small(session.range(10**9), max_rows), "id"
            )
        )

    assert "BroadcastExchange" in get_join_operators(spark, 1000)
    assert "BroadcastExchange" not in get_join_operators(
        spark, 10**9
    ) + get_join_operators(without_broadcasts, 1000)
