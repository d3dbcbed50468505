"""Small corpora for tests. All texts built with these helpers are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from airtrust.llm.recipe import SCHEMAS
from tests.builders import make_df

# Names that the operators use for their own intermediate columns.
CONFLICTING_COLUMNS = (
    "id doc variant offset data start end count token block set rank label name words hits spans features size weight "
    "component bucket identity row value number _0 _share"
).split()


def make_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstu", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )


def documents(spark: SparkSession, texts: Iterable[str | None | tuple]) -> DataFrame:
    """Build a documents DataFrame from texts (IDs start at 0) or ``(doc_id, text[, lang[, source]])`` tuples."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    records = [
        dict(
            zip(("doc_id", "text", "lang", "source"), row),
            n_chars=row[1] and len(row[1]) or 0,
        )
        for row in rows
    ]
    return make_df(spark, SCHEMAS["documents"], records).repartition(2)


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS, "with.dot"], lit("mine"))
    )


def assert_columns_preserved(df: DataFrame) -> None:
    assert {
        tuple(row) for row in df.select(*CONFLICTING_COLUMNS, "`with.dot`").collect()
    } == {("mine",) * (len(CONFLICTING_COLUMNS) + 1)}


def uses_python_workers(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(name in plan for name in ("Python", "Arrow", "Pandas", "ExistingRDD"))
