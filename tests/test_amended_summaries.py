"""Corrections must not shuffle the summaries of unaffected stations or accumulate small files."""

from airtrust.sources.editions import SnapshotStore, Layout
from tests.builders import rows


def test_amend_compacts_partition_with_many_small_files(spark, folder):
    table = Layout("numbers", "id bigint, part string", ["id"], "part")
    draft = SnapshotStore(folder).open().draft()
    draft.put(
        table, spark.range(0, 12, 1, 12).selectExpr("id", "'a' AS part"), shuffle=False
    )
    draft.amend(
        table,
        draft.read(table),
        spark.range(12, 13).selectExpr("id", "'a' AS part"),
        ["a"],
    )
    assert len(draft.read(table).inputFiles()) == 2
    assert sorted(row.id for row in draft.read(table).collect()) == list(range(13))
