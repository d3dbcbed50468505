"""Versioned model storage.

Every save creates a new numbered version and never overwrites an existing one, so an interrupted run cannot corrupt
the model in use. A version is committed once its completion marker, which is written last, exists.
"""

import json
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from airtrust.models import forest
from airtrust.scale.parallel import run_concurrently
from airtrust.sources.cards import ReportPage
from airtrust.sources.files import Folder

_MANIFEST_FILE = "manifest.json"
_COMPLETION_MARKER = "_COMPLETE"
_VERSION_PREFIX = "version-"


def _list_versions(folder: Folder) -> list[str]:
    return [name for name in folder.names() if name.startswith(_VERSION_PREFIX)]


def save_version(
    folder: Folder, manifest: Mapping, forests: forest.Forests, **tables: DataFrame
) -> Folder:
    """Write a new version under ``folder`` and return its directory."""
    latest_number = max(
        (int(name.removeprefix(_VERSION_PREFIX)) for name in _list_versions(folder)),
        default=0,
    )
    version_dir = folder / f"{_VERSION_PREFIX}{latest_number + 1:06d}"
    tables["forests"] = folder.spark.createDataFrame(forests.table, forest.SCHEMA)
    run_concurrently(
        folder.spark,
        *[
            partial(df.write.parquet, (version_dir / name).path)
            for name, df in tables.items()
        ],
    )
    version_dir.write_text(_MANIFEST_FILE, json.dumps(manifest, indent=2))
    version_dir.write_text(_COMPLETION_MARKER, "")
    return version_dir


def _find_latest_version(folder: Folder) -> Folder | None:
    return next(
        (
            folder / name
            for name in reversed(_list_versions(folder))
            if (folder / name).holds(_COMPLETION_MARKER)
        ),
        None,
    )


def latest_version(folder: Folder) -> Folder:
    """Return the directory of the latest committed version."""
    if version_dir := _find_latest_version(folder):
        return version_dir
    raise FileNotFoundError(f"no model has been saved in {folder.path}")


def model_card(folder: Folder, title: str) -> ReportPage:
    """Return the latest version's model card, or the layer's own card if it has no model and uses only rules."""
    return ReportPage(_find_latest_version(folder) or folder, title)


def load_version(version_dir: Folder) -> tuple[dict, forest.Forests]:
    """Load a version's manifest and forests."""
    forests_df = version_dir.spark.read.schema(forest.SCHEMA).parquet(
        (version_dir / "forests").path
    )
    return json.loads(version_dir.read_text(_MANIFEST_FILE)), forest.Forests(
        forests_df.toArrow().sort_by("space")
    )
