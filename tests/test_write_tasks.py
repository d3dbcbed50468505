"""The number of write tasks scales with the table's row count."""

from pyspark.sql.functions import col, collect_set, spark_partition_id

from airtrust.sources.table import repartition_for_write


def test_large_partitions_are_spread_across_tasks_without_splitting(with_task_rows):
    df = with_task_rows(20).range(6400).withColumn("part", col("id") % 64)
    repartitioned_df = repartition_for_write(
        df, ["part"], ["id"], [100] * 64, rows_per_file=10_000
    )
    tasks = (
        repartitioned_df.groupBy(spark_partition_id())
        .agg(collect_set("part").alias("parts"))
        .collect()
    )
    assert sorted(part for task in tasks for part in task["parts"]) == list(range(64))
    assert max(len(task["parts"]) for task in tasks) <= 3
