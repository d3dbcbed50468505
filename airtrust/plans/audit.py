"""Audit a stored bronze folder against its source, byte for byte. Neither folder is modified."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from airtrust.operators import digest_tree
from airtrust.operators.digest_tree import FOLDER_KEYS, SIDES
from airtrust.scale.scratch import materialize
from airtrust.scale.skew import join_lookup
from airtrust.sources.files import Folder
from airtrust.sources.objects import hash_objects, list_objects_recursive


@dataclass(frozen=True)
class Audit:
    """``files`` holds a verdict per ``object_key``; ``folders`` holds verdict counts and digests per location-month."""

    files: DataFrame
    folders: DataFrame


def audit_folders(
    source: Folder, bronze: Folder, report: Folder, prefix: str = ""
) -> Audit:
    """Compare every file under ``prefix`` in either folder and write the verdicts to the new folder ``report``.

    The verdicts are ``not_copied``, ``no_source``, ``identical``, ``unreadable`` (invalid gzip in bronze), ``repacked``
    (same decompressed content) and ``differs``. Every file is read in full once; sizes and timestamps are ignored.
    Only files whose bytes differ are read again, for decompression. Unexpected, empty and corrupt files are compared
    like any other.
    """
    roots = dict(zip(SIDES, (source, bronze)))
    if any(
        f"{report.uri}/".startswith(f"{(root / prefix).uri}/")
        for root in roots.values()
    ):
        raise ValueError("the report must lie outside the folders that are audited")

    side_digests = [
        hash_objects(root, list_objects_recursive(root, prefix))
        for root in roots.values()
    ]
    side_digests = [
        digests.withColumn("side", lit(side))
        for side, digests in zip(SIDES, side_digests)
    ]
    files = materialize(digest_tree.with_folders(DataFrame.union(*side_digests)))
    folders = materialize(digest_tree.folder_digests(files))
    mismatched_folders = materialize(digest_tree.differing_folders(folders))

    intact_files = join_lookup(
        files.filter(col("side") == SIDES[0]),
        mismatched_folders,
        FOLDER_KEYS,
        ["object_key"],
        "left_anti",
    )
    intact_files = intact_files.select(
        "object_key", "folder", lit("identical").alias("verdict")
    )
    compared_files = _judge_files(
        join_lookup(
            files, mismatched_folders, FOLDER_KEYS, ["object_key"], "left_semi"
        ),
        roots,
    )
    verdicts = intact_files.withColumn("folder_intact", lit(True)).union(
        compared_files.withColumn("folder_intact", lit(False))
    )

    verdicts = _write_and_reload(verdicts, report / "files")
    folder_summary = digest_tree.count_verdicts_by_folder(verdicts).join(
        digest_tree.pivot_digests_by_side(folders, ["folder"]), "folder"
    )
    return Audit(verdicts, _write_and_reload(folder_summary, report / "folders"))


def _judge_files(files: DataFrame, roots: dict[str, Folder]) -> DataFrame:
    digest_pairs = materialize(
        digest_tree.pivot_digests_by_side(files, ["object_key", "folder"])
    )
    mismatched_files = digest_pairs.filter("source_digest <> bronze_digest")
    for side, root in roots.items():
        content_digests = hash_objects(
            root, mismatched_files, unpacked=True
        ).withColumnRenamed("digest", f"{side}_text")
        digest_pairs = digest_pairs.join(content_digests, "object_key", "left")
    return digest_pairs.select(
        "object_key", "folder", digest_tree.verdict().alias("verdict")
    )


def _write_and_reload(df: DataFrame, folder: Folder) -> DataFrame:
    df.write.parquet(folder.path)
    return folder.spark.read.schema(df.schema).parquet(folder.path)
