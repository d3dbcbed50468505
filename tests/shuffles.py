"""Helpers for inspecting the shuffles a job plans when its tables are too large for automatic broadcast joins."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def large_table_session(spark: SparkSession) -> SparkSession:
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def get_shuffle_partitionings(df: DataFrame, column: str = "datetime_utc") -> list[str]:
    """Return the partitioning of each shuffle that outputs `column`; the default matches unaggregated readings."""
    partitionings = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange" and f"{column}#" in node.output().toString():
            partitionings.append(node.outputPartitioning().toString())
        children = node.children()
        stack.extend(children.apply(i) for i in range(children.size()))
    return partitionings


@contextmanager
def shuffles_of_writes(column: str = "datetime_utc") -> Iterator[list[str]]:
    """Record the partitioning of each shuffle that outputs `column`, across all Parquet writes in the block."""
    partitionings = []
    original_parquet = DataFrameWriter.parquet

    def record_and_write(
        writer: DataFrameWriter, *args: object, **kwargs: object
    ) -> None:
        partitionings.extend(get_shuffle_partitionings(writer._df, column))
        original_parquet(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_and_write)
        yield partitionings


@contextmanager
def shuffled_sources() -> Iterator[dict[str, set[str]]]:
    """Map each table written in the block to the source tables whose rows are shuffled to produce it.

    Snapshot store tables are identified by name, all others by path.
    """
    sources_by_table = {}
    original_parquet = DataFrameWriter.parquet

    def get_table_name(path: str) -> str:
        return re.sub(r".*/(\w+)/write=.*", r"\1", path)

    def record_and_write(
        writer: DataFrameWriter, path: str, *args: object, **kwargs: object
    ) -> None:
        sources = sources_by_table.setdefault(get_table_name(path), set())
        stack = [(writer._df._jdf.queryExecution().executedPlan(), False)]
        while stack:
            node, is_shuffled = stack.pop()
            if is_shuffled and node.nodeName().startswith("Scan parquet"):
                sources.update(
                    map(get_table_name, node.relation().location().inputFiles())
                )
            children, node_name = node.children(), node.nodeName()
            is_shuffled = node_name == "Exchange" or (
                is_shuffled and node_name != "BroadcastExchange"
            )
            stack.extend(
                (children.apply(i), is_shuffled) for i in range(children.size())
            )
        original_parquet(writer, path, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_and_write)
        yield sources_by_table
