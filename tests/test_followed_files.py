"""A stream of many small files is read using a small number of tasks."""

from airtrust.operators.raw_files import current_versions
from airtrust.scale.parallel import get_parallelism
from airtrust.sources.bronze import BronzeZone
from airtrust.sources.files import Folder
from airtrust.sources.silver import SilverZone
from airtrust.streaming.files import stream_folder_to_silver
from tests.builders import make_df, version


def test_micro_batch_file_count_does_not_exceed_parallelism(spark, folder, monkeypatch):
    spark = spark.newSession()
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    root = Folder(spark, folder.path)
    num_files = 3 * get_parallelism(spark)
    batches = []
    archive_df = make_df(
        spark, "archive_files", [version(i, i, 1, [1.0]) for i in range(num_files)]
    )
    BronzeZone(root / "bronze").take_in(archive_df, current_versions(archive_df))
    monkeypatch.setattr(
        SilverZone,
        "merge_files",
        lambda _, batch_df, __: batches.append(
            (batch_df.count(), batch_df.inputFiles())
        ),
    )
    stream_folder_to_silver(
        root / "bronze", make_df(spark, "unit_factors", []), SilverZone(root / "silver")
    )
    ((row_count, batch_files),) = batches
    assert row_count == num_files and len(batch_files) <= get_parallelism(spark)
