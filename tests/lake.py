"""A test data lake with small synthetic zones and input tables, and a spy that records the paths a job reads."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader, SparkSession

from airtrust.operators.alerts import rank_by_deviation
from airtrust.operators.delivery import append_publication_fetches
from airtrust.operators.fusion import fuse
from airtrust.plans.analysis import Analysis
from airtrust.plans.scheduled_run import Zones
from airtrust.scale.scratch import materialize
from airtrust.sources.files import Folder
from airtrust.sources.inputs import Inputs
from tests.builders import make_df
from tests.compare import assert_same_rows


class Lake:
    def __init__(
        self,
        spark: SparkSession,
        root: Path,
        readings: Iterable[dict] = (),
        **tables: Iterable,
    ):
        self.spark = spark
        self.root = Folder(spark, str(root / "zones"))
        self.inputs, self.zones = Inputs(spark, str(root / "data")), Zones.under(
            spark, self.root.path
        )
        for name, rows in ({"fetch_log": []} | tables).items():
            self.write(name, rows)
        if readings:
            self.zones.silver.replace_days(make_df(spark, "measurements", readings))

    def write(self, name: str, rows: Iterable, mode: str = "overwrite") -> None:
        partition_column = "http_status" if name == "fetch_log" else None
        make_df(self.spark, name, rows).coalesce(1).write.parquet(
            self.inputs.location(name).path, mode, partition_column
        )

    def assert_gold_is_as_if_made_afresh(self, all_signals: bool = False) -> None:
        fetch_log = append_publication_fetches(
            self.inputs.table("fetch_log"), self.zones.bronze.publications.read()
        )
        silver = materialize(self.zones.silver.history())
        gold = self.zones.gold
        recomputed = Analysis(silver, self.inputs.table("stations"), fetch_log)
        incidents = materialize(
            recomputed.with_all_signals(recomputed.incidents)
            if all_signals
            else recomputed.incidents
        )
        alerts = rank_by_deviation(recomputed.alerts)
        fused_alerts = fuse(alerts, incidents, recomputed.stations)
        for actual_df, expected_df in (
            (gold.quality_incidents.read(), incidents),
            (gold.scored_alerts.read(), alerts),
            (gold.standing_alerts(), fused_alerts),
        ):
            common_columns = [
                name for name in actual_df.columns if name in expected_df.columns
            ]
            assert_same_rows(
                actual_df[common_columns].toArrow(),
                expected_df[common_columns].toArrow(),
            )

    @contextmanager
    def watching(self) -> Iterator[set[str]]:
        """Record the zone paths passed to ``DataFrameReader.parquet``, relative to the zones root."""
        read_paths = set()
        original_parquet = DataFrameReader.parquet

        def parquet_spy(reader: DataFrameReader, *paths: str):
            read_paths.update(
                path.removeprefix(f"{self.root.path}/")
                for path in paths
                if path.startswith(self.root.path)
            )
            return original_parquet(reader, *paths)

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(DataFrameReader, "parquet", parquet_spy)
            yield read_paths
