"""Run user-supplied SQL restricted to an allowlist of tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from airtrust.sources.table import create_empty_df

# Logical plan leaf nodes that do not read from storage.
_ALLOWED_LEAF_NODES = {
    "Range",
    "LocalRelation",
    "OneRowRelation",
    "ResolvedInlineTable",
    "CTERelationRef",
    "UnionLoopRef",
}


class UnboundedReadError(ValueError):
    """Raised when a query reads from a source other than the allowed tables."""


def run_restricted_query(
    spark: SparkSession, query: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Run a single SELECT query against the named tables.

    The query is wrapped in a subquery, so it cannot be a DDL or DML command. It is first analyzed against empty
    placeholder tables and rejected if the plan still reads from storage, whether by path or through a view.
    """
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
    subquery = query.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    statement = f"WITH {ctes} SELECT * FROM (\n{subquery}\n)"
    empty_tables = {
        name: create_empty_df(spark, df.schema.toDDL()) for name, df in tables.items()
    }
    if (
        not _get_plan_leaf_types(spark.sql(statement, **empty_tables))
        <= _ALLOWED_LEAF_NODES
    ):
        raise UnboundedReadError(f"a statement may read only {', '.join(tables)}")
    return spark.sql(statement, **tables)


def _get_plan_leaf_types(df: DataFrame) -> set[str]:
    """Return the leaf node types of the analyzed plan and all its subqueries."""

    def to_list(scala_seq) -> list:
        return [scala_seq.apply(i) for i in range(scala_seq.size())]

    plan = df._jdf.queryExecution().analyzed()
    return {
        leaf.nodeName()
        for subplan in (plan, *to_list(plan.subqueriesAll()))
        for leaf in to_list(subplan.collectLeaves())
    }
