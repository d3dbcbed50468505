"""Each large partition is sorted in its own task, and the shuffle uses no more tasks than there are partitions."""

from pathlib import PurePosixPath

from airtrust.sources.files import Folder
from airtrust.sources.table import daily_table


def test_writes_each_large_date_partition_in_its_own_task(with_task_rows, folder):
    spark = with_task_rows(2)
    table = daily_table(
        Folder(spark, folder.path), "id bigint, local_date date", ["id"]
    )
    table.overwrite(
        spark.range(600).selectExpr(
            "id", "DATE '2024-01-01' + int(id % 60) AS local_date"
        )
    )
    task_ids = [
        int(PurePosixPath(path).name.split("-")[1])
        for path in table.read().inputFiles()
    ]
    assert sorted(task_ids) == list(range(60))
    assert sorted(row.id for row in table.read().collect()) == list(range(600))
