"""Compare two directories using a Merkle tree with three levels: files, folders and branches (locations).

A node's digest covers the names and digests of its children, so a subtree whose digest matches on both sides is
skipped. Files are compared individually only in folders that differ.

The ``side`` column identifies each row as ``source`` or ``bronze``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    conv,
    count,
    regexp_extract,
    sha2,
    substring,
    substring_index,
    when,
)

from airtrust.functions.expressions import alias_columns

SIDES = ("source", "bronze")
VERDICTS = ("identical", "not_copied", "no_source", "unreadable", "repacked", "differs")
FOLDER_KEYS = ["branch", "folder"]

# The first three path segments of an archive key identify the location.
_BRANCH_DEPTH = 3
_HEX_DIGITS_PER_SUM = 15


def with_folders(files: DataFrame) -> DataFrame:
    """Add the parent ``folder`` of each ``object_key`` (empty if it has none) and that folder's ``branch`` prefix."""
    folder = regexp_extract("object_key", "(?s)(.*)/", 1)
    return files.withColumn("folder", folder).withColumn(
        "branch", substring_index("folder", "/", _BRANCH_DEPTH)
    )


def _aggregate_child_digests(
    children: DataFrame, name_col: str, keys: Sequence[str]
) -> DataFrame:
    """Compute parent digests by summing child hashes, which is order-independent and allows partial aggregation."""
    hashed = children.withColumn("hash", sha2(concat("digest", name_col), 256))
    chunks = [
        substring("hash", 1 + _HEX_DIGITS_PER_SUM * i, _HEX_DIGITS_PER_SUM)
        for i in range(4)
    ]
    sums = [F.sum(conv(chunk, 16, 10).cast("decimal(28)")) for chunk in chunks]
    return hashed.groupBy("side", *keys).agg(
        sha2(concat_ws(" ", count("*"), *sums), 256).alias("digest")
    )


def folder_digests(files: DataFrame) -> DataFrame:
    """Aggregate file digests into one ``digest`` per side and folder."""
    return _aggregate_child_digests(files, "object_key", FOLDER_KEYS)


def pivot_digests_by_side(nodes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pivot to one row per node with ``source_digest`` and ``bronze_digest``, null where that side lacks the node."""
    digests = {
        f"{side}_digest": f"max(IF(side = '{side}', digest, NULL))" for side in SIDES
    }
    return nodes.groupBy(*keys).agg(*alias_columns(**digests))


def digests_differ() -> Column:
    return ~col("source_digest").eqNullSafe(col("bronze_digest"))


def differing_folders(folders: DataFrame) -> DataFrame:
    """Return the folders whose digests differ, pruning branches whose digests match."""
    branches = pivot_digests_by_side(
        _aggregate_child_digests(folders, "folder", ["branch"]), ["branch"]
    ).filter(digests_differ())
    return (
        pivot_digests_by_side(
            folders.join(branches, "branch", "left_semi"), FOLDER_KEYS
        )
        .filter(digests_differ())
        .select(*FOLDER_KEYS)
    )


def verdict() -> Column:
    """Classify a file from each side's raw digest and decompressed digest (``source_text``, ``bronze_text``)."""
    return (
        when(col("bronze_digest").isNull(), "not_copied")
        .when(col("source_digest").isNull(), "no_source")
        .when(~digests_differ(), "identical")
        .when(col("bronze_text").isNull(), "unreadable")
        .when(col("bronze_text") == col("source_text"), "repacked")
        .otherwise("differs")
    )


def count_verdicts_by_folder(files: DataFrame) -> DataFrame:
    """Count the files with each verdict in each folder."""
    counts = {name: f"count_if(verdict = '{name}')" for name in VERDICTS}
    return files.groupBy("folder", "folder_intact").agg(*alias_columns(**counts))
