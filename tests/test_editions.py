"""Gold readers see atomic snapshots and global ranks, even though only changed date partitions are rewritten."""

import random
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from airtrust.operators.alerts import compute_global_ranks
from airtrust.sources.editions import ConcurrentCommitError, SnapshotStore
from airtrust.sources.files import Folder
from airtrust.sources.gold import SCORED_ALERTS, GoldZone
from tests.builders import day, make_df, rows
from tests.interruptions import SimulatedInterruption, stopping_at
from tests.test_zones import FUSED_SCHEMA, publish, snapshot_files

COUNTS_QUERY = "SELECT " + ", ".join(
    f"(SELECT count(*) FROM {name}) AS {name}"
    for name in (
        "quality_incidents",
        "scored_alerts",
        "fused_alerts",
        "withdrawn_alerts",
    )
)


def get_gold_counts(gold: GoldZone) -> tuple:
    return tuple(gold.sql(COUNTS_QUERY, day(1), day(9)).first())


def test_publish_is_atomic_when_interrupted_at_any_step(spark, folder):
    gold = GoldZone(folder)
    updated_statuses = {2: "escalated", 3: "quarantined"}
    unpublished = gold.pinned()
    publish(spark, gold, {1: "escalated"})
    pinned = gold.pinned()
    files = snapshot_files(folder)

    def interrupt_after(last_table: str) -> GoldZone:
        def interrupt(table: str) -> None:
            if table == last_table:
                raise SimulatedInterruption

        return replace(gold, on_stored=interrupt)

    for table in ("quality_incidents", "scored_alerts", "fused_alerts"):
        with pytest.raises(SimulatedInterruption):
            publish(spark, interrupt_after(table), updated_statuses)
        assert get_gold_counts(gold) == (1, 1, 1, 0)
    with stopping_at(Folder, "write_text", after=True):
        publish(spark, gold, updated_statuses)
    assert get_gold_counts(gold) == (1, 1, 1, 0)

    publish(spark, gold, updated_statuses)
    assert (
        get_gold_counts(unpublished),
        get_gold_counts(pinned),
        get_gold_counts(gold),
    ) == ((0, 0, 0, 0), (1, 1, 1, 0), (2, 2, 2, 1))
    assert files.items() <= snapshot_files(folder).items()
    files = snapshot_files(folder)
    publish(spark, gold, updated_statuses)
    assert snapshot_files(folder) == files


def test_second_concurrent_commit_is_rejected(folder):
    first, second = (SnapshotStore(folder).open().draft() for _ in range(2))
    first.notes["job"], second.notes["job"] = "first", "second"
    first.commit()
    with pytest.raises(ConcurrentCommitError):
        second.commit()
    assert SnapshotStore(folder).open().notes == {"job": "first"}


def test_new_alert_updates_existing_ranks_without_rewriting_their_partitions(
    spark, folder
):
    def publish_z_scores(z_by_day: dict[int, float]) -> None:
        fused_df = make_df(
            spark,
            FUSED_SCHEMA,
            [
                ("station", 1, "o3", day(n), z, 1, 0, [], "", 1)
                for n, z in z_by_day.items()
            ],
        )
        gold.publish(
            fused_df.withColumn("location_id", col("scope_id")), fused_df, fused_df
        )

    gold = GoldZone(folder)
    publish_z_scores({1: 4, 2: -6, 40: 4, 41: 5})
    initial_gold = gold.pinned()
    publish_z_scores({1: 4, 2: -6, 40: 4, 70: 9, 71: 4.5})

    assert gold.edition().changed_since(initial_gold.edition(), SCORED_ALERTS) == {
        str(day(n)) for n in (41, 70, 71)
    }
    assert [
        rank
        for _, rank in rows(
            initial_gold.scored_alerts.read(), "local_date", "alert_rank"
        )
    ] == [3, 1, 4, 2]
    assert [
        rank for _, rank in rows(gold.scored_alerts.read(), "local_date", "alert_rank")
    ] == [4, 2, 5, 1, 3]
    ranked_df, unranked_df = (
        gold.sql(f"SELECT {column} FROM scored_alerts", day(40), day(40))
        for column in ("alert_rank", "z")
    )
    assert rows(ranked_df) == [(5,)]
    assert {
        Path(path).parent.name
        for path in ranked_df.inputFiles()
        if "month=" not in path
    } == {f"local_date={day(40)}"}
    assert len(unranked_df.inputFiles()) == 1

    publish_z_scores({70: 9, 71: 4.5})
    active_files = [
        path
        for table in gold.tables(day(1), day(99)).values()
        for path in table.inputFiles()
    ]
    superseded = SnapshotStore(folder).superseded(keep=1)
    assert superseded and not any(
        stale_path in path for stale_path in superseded for path in active_files
    )
    assert SnapshotStore(folder).superseded(keep=3) == []


def test_global_ranks_of_subset_match_full_sort_with_many_ties(spark):
    rng = random.Random(0)
    records = [
        (
            scope,
            scope_id,
            "o3",
            day(n),
            rng.choice([3.0, -3.0, 3.0000001, 1e300, rng.uniform(3, 3.01)]),
        )
        for scope in ("region", "station")
        for scope_id in range(-600, 600, 37)
        for n in range(1, 9)
    ]
    alerts_df = make_df(
        spark,
        "scope string, scope_id bigint, parameter string, local_date date, z double",
        records,
    )
    sorted_records = sorted(
        records, key=lambda row: (row[0], -abs(row[4]), row[1], row[3])
    )
    expected = [
        (*row[:4], index % (len(records) // 2) + 1)
        for index, row in enumerate(sorted_records)
        if row[3] == day(3)
    ]
    assert rows(
        compute_global_ranks(alerts_df.filter(col("local_date") == day(3)), alerts_df)
    ) == sorted(expected)
