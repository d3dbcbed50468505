"""Evaluation metrics for the alerts, the health checks and their fusion. Nothing here feeds back into detection."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_remove,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    exists,
    explode,
    inline,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    trim,
    try_divide,
    upper,
    when,
)

from airtrust.functions.stats import is_true, zero_if_null
from airtrust.operators.fusion import ESCALATED, QUARANTINED, fuse
from airtrust.operators.health import (
    DEGRADATION_CODES,
    PLATFORM_CODE,
    HealthRules,
    rule_and_model_incidents,
    rule_incidents,
)
from airtrust.operators.levels import explode_scopes
from airtrust.operators.reviews import latest_verdicts
from airtrust.scale.joins import join_null_safe
from airtrust.scale.scratch import materialize
from airtrust.schema import LOCATION_DAY_KEYS, SERIES_KEYS, STATION_DAY_KEYS

TOP_KS = (10, 50, 100, 500, 1000)
PERCENT_STEPS = tuple(range(0, 101, 5))
DETECTOR_PAIRS = (("forest", "lof"), ("forest", "dbscan"), ("lof", "dbscan"))


def filter_station_scope(scoped: DataFrame, parameter: str | None = None) -> DataFrame:
    """Filter to station scope, and optionally to one pollutant, renaming ``scope_id`` to ``location_id``."""
    df = scoped.filter(col("scope") == "station").withColumnRenamed(
        "scope_id", "location_id"
    )
    return df if parameter is None else df.filter(col("parameter") == parameter)


def count_in_top_k(
    df: DataFrame,
    order_by: Sequence[Column | str],
    flags: Mapping[str, Column],
    ks: Sequence[int] = TOP_KS,
) -> DataFrame:
    """Count the top ``k`` rows (``considered``) and those with each flag. Return one row per ``k``, even if empty."""
    flagged = df.select(
        struct(*order_by).alias("place"),
        *[is_true(flag).alias(name) for name, flag in flags.items()],
    )
    top_rows = (
        flagged.orderBy("place")
        .limit(max(ks))
        .agg(sort_array(collect_list(struct("*"))).alias("best"))
    )
    top_k = F.slice("best", 1, col("k"))
    return top_rows.withColumn("k", explode(lit(list(ks)))).select(
        "k",
        size(top_k).cast("bigint").alias("considered"),
        *[
            size(array_remove(top_k[name], False)).cast("bigint").alias(name)
            for name in flags
        ],
    )


def _deviation_sort_order() -> list[Column | str]:
    return [-F.abs("z"), *STATION_DAY_KEYS]


def precision_at_k(
    alerts: DataFrame,
    labels: DataFrame,
    exceedance: DataFrame,
    ks: Sequence[int] = TOP_KS,
) -> DataFrame:
    """Compute precision@k of PM2.5 station alerts against sustained-elevation and guideline-exceedance labels."""
    over_limit = exceedance.filter(
        (col("parameter") == "pm25") & col("exceeded")
    ).select(*LOCATION_DAY_KEYS, "exceeded")
    labelled = (
        filter_station_scope(alerts, "pm25")
        .join(
            labels.filter("label").select(*LOCATION_DAY_KEYS, "label"),
            LOCATION_DAY_KEYS,
            "left",
        )
        .join(over_limit.distinct(), LOCATION_DAY_KEYS, "left")
    )
    label_kinds = {"sustained": col("label"), "guideline": col("exceeded")}
    counts = count_in_top_k(labelled, _deviation_sort_order(), label_kinds, ks)
    return counts.unpivot(
        ["k", "considered"], list(label_kinds), "label_kind", "hits"
    ).select(
        "label_kind",
        "k",
        "considered",
        "hits",
        try_divide("hits", "considered").alias("precision_at_k"),
    )


def ensemble_precision_at_k(
    scored: DataFrame, labels: DataFrame, ks: Sequence[int] = TOP_KS
) -> DataFrame:
    """Compute precision@k of the ensemble, forest and LOF rankings, alongside the base rate."""
    labelled = filter_station_scope(scored, "pm25").join(
        labels.select(*LOCATION_DAY_KEYS, "label"), LOCATION_DAY_KEYS, "left"
    )
    labelled = materialize(
        labelled.select(
            *LOCATION_DAY_KEYS,
            "alert_rank",
            "forest_score",
            "lof",
            is_true("label").alias("label"),
        )
    )
    sort_orders = {
        "ensemble": ["alert_rank"],
        "forest": [isnull("forest_score"), -col("forest_score"), *LOCATION_DAY_KEYS],
        "lof": [isnull("lof"), -col("lof"), *LOCATION_DAY_KEYS],
    }
    hit_counts = [
        count_in_top_k(labelled, order_by, {"hits": col("label")}, ks).withColumn(
            "ranking", lit(name)
        )
        for name, order_by in sort_orders.items()
    ]
    base_rate = (
        labelled.select(avg(col("label").cast("double"))).scalar().alias("base_rate")
    )
    return reduce(DataFrame.union, hit_counts).select(
        "ranking",
        "k",
        "considered",
        base_rate,
        "hits",
        try_divide("hits", "considered").alias("precision_at_k"),
    )


def reviewed_precision(
    alerts: DataFrame, reviews: DataFrame, ks: Sequence[int] = TOP_KS
) -> DataFrame:
    """Compute precision and inter-rater agreement among the top station alerts that have at least two reviewers.

    Each reviewer's latest decided verdict is used. An alert is confirmed only if all reviewers mark it genuine.
    """
    verdicts = (
        latest_verdicts(reviews)
        .groupBy(*STATION_DAY_KEYS)
        .agg(
            count("*").alias("people"),
            F.min("genuine").alias("all_true"),
            F.max("genuine").alias("any_true"),
        )
        .filter(col("people") >= 2)
    )
    flags = {
        "reviewed": col("people").isNotNull(),
        "agreed": col("all_true") == col("any_true"),
        "confirmed": col("all_true"),
    }
    counts = count_in_top_k(
        filter_station_scope(alerts).join(verdicts, STATION_DAY_KEYS, "left"),
        _deviation_sort_order(),
        flags,
        ks,
    )
    return counts.withColumns(
        {
            "precision_at_k": try_divide("confirmed", "reviewed"),
            "agreement_rate": try_divide("agreed", "reviewed"),
        }
    )


def detector_agreement(scored: DataFrame) -> DataFrame:
    """Compute pairwise agreement between detectors, per scope and pollutant."""

    def aggregate_pair(first: str, second: str) -> Column:
        first_flag = col(f"{first}_flag")
        second_flag = col(f"{second}_flag")
        return struct(
            lit(f"{first}_{second}").alias("detector_pair"),
            count("*").alias("points"),
            count_if(first_flag & second_flag).alias("both_flag"),
            count_if(first_flag & ~second_flag).alias("first_only"),
            count_if(~first_flag & second_flag).alias("second_only"),
            count_if(~first_flag & ~second_flag).alias("neither"),
            (count_if(first_flag == second_flag) / count("*")).alias("agreement_rate"),
            try_divide(
                count_if(first_flag & second_flag), count_if(first_flag | second_flag)
            ).alias("jaccard"),
        )

    pair_stats = array(*[aggregate_pair(*pair) for pair in DETECTOR_PAIRS]).alias(
        "pairs"
    )
    return (
        scored.groupBy("scope", "parameter")
        .agg(pair_stats)
        .select("scope", "parameter", inline("pairs"))
    )


def _with_genuine_flag(
    fused: DataFrame, labels: DataFrame, stations: DataFrame
) -> DataFrame:
    """Filter to PM2.5 alerts and add ``genuine``: a positive z-score on a day labelled for the station or region."""
    keys = ["scope", "scope_id", "local_date"]
    labelled = (
        explode_scopes(labels.filter("label"), stations)
        .select(*keys, "label")
        .distinct()
    )
    alerts = fused.filter(col("parameter") == "pm25").join(labelled, keys, "left")
    return alerts.withColumn("genuine", (col("z") > 0) & is_true("label"))


def false_alert_reduction(
    fused: DataFrame, labels: DataFrame, stations: DataFrame
) -> DataFrame:
    """Compute the primary fusion metrics: the share of false alerts quarantined and of genuine alerts escalated."""
    is_genuine = col("genuine")
    counts = (
        _with_genuine_flag(fused, labels, stations)
        .groupBy("scope")
        .agg(
            count_if(~is_genuine).alias("false_alerts"),
            count_if(~is_genuine & (col("status") == QUARANTINED)).alias(
                "false_quarantined"
            ),
            count_if(is_genuine).alias("genuine_alerts"),
            count_if(is_genuine & (col("status") == ESCALATED)).alias(
                "genuine_escalated"
            ),
        )
    )
    return counts.withColumns(
        {
            "reduction": try_divide("false_quarantined", "false_alerts"),
            "retention": try_divide("genuine_escalated", "genuine_alerts"),
        }
    )


def health_model_effect(
    alerts: DataFrame, scored: DataFrame, labels: DataFrame, stations: DataFrame
) -> DataFrame:
    """Compare :func:`false_alert_reduction` on the same alerts using the health rules alone and rules plus model."""
    detectors = {"rules": rule_incidents, "rules_and_model": rule_and_model_incidents}
    results = [
        false_alert_reduction(
            fuse(alerts, detect(scored), stations), labels, stations
        ).withColumn("health", lit(name))
        for name, detect in detectors.items()
    ]
    return reduce(DataFrame.union, results)


def quarantine_threshold_sweep(
    fused: DataFrame, labels: DataFrame, stations: DataFrame
) -> DataFrame:
    """Compute reduction and retention of regional alerts for each tolerated share of unhealthy stations."""
    return _sweep_thresholds(fused, labels, stations).drop(
        "false_alerts", "genuine_alerts"
    )


def calibrate_threshold(
    fused: DataFrame, labels: DataFrame, stations: DataFrame, split_date: date
) -> DataFrame:
    """Tune the tolerated share on alerts before ``split_date`` and compare it with the strict policy in both periods.

    The chosen threshold maximises reduction plus retention, with ties going to the strictest. Unless the history has
    both false and genuine alerts there is no trade-off, and the strict threshold is chosen.
    """
    is_holdout = col("local_date") >= split_date
    history, holdout = (
        _sweep_thresholds(fused.filter(in_period), labels, stations)
        for in_period in (~is_holdout, is_holdout)
    )
    history = materialize(history)

    def score_threshold(row: Row) -> tuple[int, int]:
        # Reduction plus retention, scaled by their common denominator so the comparison is exact.
        scaled_score = (
            row.false_held * row.genuine_alerts + row.genuine_passed * row.false_alerts
        )
        return scaled_score, -row.tolerated_percent

    best_percent = max(history.collect(), key=score_threshold).tolerated_percent
    periods = history.withColumn("period", lit("history")).union(
        holdout.withColumn("period", lit("later"))
    )
    policies = periods.selectExpr(
        "*", f"explode(map('strict', 0, 'chosen', {best_percent})) AS (policy, setting)"
    )
    metric_cols = [
        "false_alerts",
        "genuine_alerts",
        "false_held",
        "genuine_passed",
        "reduction",
        "retention",
    ]
    return policies.filter("tolerated_percent = setting").select(
        "period", "policy", "tolerated_percent", *metric_cols
    )


def _sweep_thresholds(
    fused: DataFrame, labels: DataFrame, stations: DataFrame
) -> DataFrame:
    is_genuine = col("genuine")

    def count_at_threshold(percent: int) -> Column:
        is_quarantined = 100 * col("incidents") > percent * col("contributors")
        return struct(
            lit(percent).alias("tolerated_percent"),
            count_if(is_quarantined).alias("held_alerts"),
            count_if(is_quarantined & ~is_genuine).alias("false_held"),
            count_if(~is_quarantined & is_genuine).alias("genuine_passed"),
        )

    totals = _with_genuine_flag(
        fused.filter(col("scope") == "region"), labels, stations
    ).agg(
        array(*map(count_at_threshold, PERCENT_STEPS)).alias("settings"),
        count_if(~is_genuine).alias("false_alerts"),
        count_if(is_genuine).alias("genuine_alerts"),
    )
    rates = {
        "reduction": try_divide("false_held", "false_alerts"),
        "retention": try_divide("genuine_passed", "genuine_alerts"),
    }
    per_threshold = totals.select(inline("settings"), "false_alerts", "genuine_alerts")
    return per_threshold.withColumns(rates)


def _normalise_known_events(known_events: DataFrame) -> DataFrame:
    """Trim and uppercase the event codes, and set station and parameter to null for platform-wide events."""
    events = known_events.withColumn("code", upper(trim("code")))
    return events.withColumns(
        {name: when(col("code") != PLATFORM_CODE, col(name)) for name in SERIES_KEYS}
    )


def _finding_days_by_scope(findings: DataFrame, *group_cols: str) -> DataFrame:
    """Collect the distinct ``days`` for each grouping set of station and parameter, with null as a wildcard.

    Each known event then joins to at most one row, however many findings it covers.
    """
    grouping_sets = [
        [*group_cols, *scope_cols]
        for scope_cols in (SERIES_KEYS, ["location_id"], ["parameter"], [])
    ]
    return findings.groupingSets(grouping_sets, *group_cols, *SERIES_KEYS).agg(
        collect_set("local_date").alias("days")
    )


def _detection_rates(events: DataFrame) -> DataFrame:
    is_detected = exists(
        "days",
        lambda day: day.between(coalesce("start_date", day), coalesce("end_date", day)),
    )
    counts = events.groupBy("code").agg(
        count("*").alias("event_count"), count_if(is_detected).alias("detected")
    )
    return counts.withColumn("detection_rate", col("detected") / col("event_count"))


def validate_known_events(
    known_events: DataFrame, signals: DataFrame, platform_days: DataFrame
) -> DataFrame:
    """Count, per code, the manually reported events matched by a signal of that code or a platform discontinuity."""
    outages = platform_days.filter("is_discontinuity").agg(
        collect_set("fetch_date").alias("days")
    )
    outages = outages.withColumn("code", lit(PLATFORM_CODE))
    detections = _finding_days_by_scope(signals, "code").unionByName(
        outages, allowMissingColumns=True
    )
    return _detection_rates(
        join_null_safe(
            _normalise_known_events(known_events),
            detections,
            ["code", *SERIES_KEYS],
            "left",
        )
    )


def known_events_flagged(known_events: DataFrame, scored: DataFrame) -> DataFrame:
    """Count, per code, the manually reported station faults that include a day flagged by the health model.

    The model does not identify a cause, so a flag counts towards an event of any code.
    """
    codes = list(DEGRADATION_CODES.values())
    events = _normalise_known_events(known_events).filter(col("code").isin(codes))
    flagged_days = scored.filter("is_incident").select(*STATION_DAY_KEYS)
    return _detection_rates(
        join_null_safe(
            events, _finding_days_by_scope(flagged_days), SERIES_KEYS, "left"
        )
    )


def quality_model_gate(
    scored: DataFrame, rules: HealthRules = HealthRules()
) -> DataFrame:
    """Run the go/no-go check that the unsupervised health model scores obvious failures above healthy days."""
    categories = {
        "stuck": col("max_stuck_run") >= rules.stuck_run,
        "negative": col("negative_count") > 0,
        "dropout": col("readings_received") == 0,
        "healthy": ~col("is_incident"),
    }
    mean_scores = {
        name: avg(when(condition, col("anomaly_score")))
        for name, condition in categories.items()
    }

    def aggregate_category(name: str) -> Column:
        row_count = count_if(categories[name])
        flagged_count = count_if(categories[name] & col("model_flag"))
        return struct(
            lit(name).alias("category"),
            row_count.alias("metric_rows"),
            flagged_count.alias("flagged"),
            try_divide(flagged_count, row_count).alias("flagged_share"),
            mean_scores[name].alias("mean_score"),
            when(
                lit(name != "healthy"), mean_scores[name] > mean_scores["healthy"]
            ).alias("passed"),
        )

    rule_results = rule_incidents(
        scored.withColumnRenamed("is_incident", "model_flag"), rules
    )
    return rule_results.agg(
        array(*map(aggregate_category, categories)).alias("outcomes")
    ).select(inline("outcomes"))


def precision_recall_curves(
    trials: DataFrame,
    kinds: Sequence[str],
    severities: Sequence[float],
    percents: Sequence[int] = PERCENT_STEPS,
) -> DataFrame:
    """Compute precision and recall for every combination of kind, severity and threshold.

    ``trials`` has a ``kind``, a ``severity`` (0 for the controls) and a ``score`` (null if unscored).
    """
    thresholds = lit(list(percents))
    max_threshold_met = array_max(
        F.filter(thresholds, lambda percent: col("score") >= percent / 100)
    )
    # At most one row per kind, severity and threshold, regardless of the number of trials.
    histogram = trials.groupBy(
        "kind", "severity", max_threshold_met.alias("cleared")
    ).count()
    grid = (
        histogram.agg(collect_list(struct("*")).alias("bars"))
        .withColumn("kind", explode(lit(list(kinds))))
        .withColumn("severity", explode(lit(list(severities))))
        .withColumn("threshold_percent", explode(thresholds))
    )

    def count_trials(severity: Column, flagged_only: bool) -> Column:
        def add_bucket(acc: Column, bucket: Column) -> Column:
            matches = (bucket["kind"] == col("kind")) & (bucket["severity"] == severity)
            matches = (
                matches & (bucket["cleared"] >= col("threshold_percent"))
                if flagged_only
                else matches
            )
            return acc + zero_if_null(when(matches, bucket["count"]))

        return aggregate("bars", lit(0).cast("bigint"), add_bucket)

    counts = grid.select(
        "kind",
        "severity",
        "threshold_percent",
        count_trials(col("severity"), flagged_only=False).alias("positives"),
        count_trials(lit(0.0), flagged_only=False).alias("negatives"),
        count_trials(col("severity"), flagged_only=True).alias("true_positives"),
        count_trials(lit(0.0), flagged_only=True).alias("false_positives"),
    )
    return counts.withColumns(
        {
            "precision_rate": try_divide(
                "true_positives", col("true_positives") + col("false_positives")
            ),
            "recall_rate": try_divide("true_positives", "positives"),
        }
    )
