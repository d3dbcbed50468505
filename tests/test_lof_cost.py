"""Local outlier factor (LOF) scoring does not shuffle the materialized neighbour lists."""

from pyspark.sql.functions import col

from airtrust.models.graph import Nodes
from airtrust.models.lof import Neighbourhoods
from airtrust.scale.scratch import materialize
from tests.builders import make_df
from tests.shuffles import large_table_session, shuffles_of_writes


def test_lof_does_not_shuffle_neighbour_lists_or_leak_catalog_tables(spark):
    spark = large_table_session(spark)
    points_df = materialize(
        make_df(spark, "space string, x double", [("a", x) for x in (0, 1, 2, 10)])
    )
    nodes = Nodes.of(points_df.withColumn("key", col("x")), ["x"], ["key"], 2)
    neighbourhoods = Neighbourhoods.of(nodes.neighbours({"a": 4}), 2)
    with shuffles_of_writes("neighbour_ids") as shuffles:
        assert (
            materialize(
                neighbourhoods.outlier_factors(neighbourhoods.local_densities())
            ).count()
            == 4
        )
    assert shuffles == [] and spark.catalog.listTables() == []
