"""Data quality checks for readings: clock anomalies, and passings with no matching entry or checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count,
    expr,
    greatest,
    isnull,
    lit,
    size,
    struct,
    when,
)

from splitline.functions.text import normalize_text
from splitline.model import CHECKPOINT_KEY, ENTRY_KEY, MAT_KEY, PASSING_KEY
from splitline.operators.current import current_passings, distinct_entries
from splitline.operators.joins import Lookup, balanced_join
from splitline.workspace import materialize

CLOCK_TOLERANCE_SEC = 5.0


def find_clock_anomalies(
    entries: DataFrame, passings: DataFrame, tolerance_sec: float = CLOCK_TOLERANCE_SEC
) -> DataFrame:
    """Return current passings whose clock time is off by more than `tolerance_sec`, with per-mat counts.

    `off_gun_sec` is the clock time minus the expected time (gun time plus elapsed time), and is checked in
    both directions. `after_arrival_sec` is the clock time minus `received_at`, and is a fault only when
    positive. A metric with a missing input is null and does not count as a fault.
    """
    current = current_passings(passings, "time_ms", "raw_time", "received_at").filter(
        "raw_time IS NOT NULL"
    )
    offsets = current.join(
        distinct_entries(entries, "gun_time"), ENTRY_KEY, "left"
    ).selectExpr(
        *PASSING_KEY,
        "(unix_millis(raw_time) - unix_millis(gun_time) - double(time_ms)) / 1000 AS off_gun_sec",
        "(unix_millis(raw_time) - unix_millis(received_at)) / 1000 AS after_arrival_sec",
    )
    is_faulty = greatest(F.abs("off_gun_sec"), "after_arrival_sec") > tolerance_sec
    fault = when(is_faulty, struct("athlete_id", "off_gun_sec", "after_arrival_sec"))
    # Valid readings aggregate to one row per mat, so passings are scanned once and the materialized result is small.
    counts = materialize(offsets.groupBy(*MAT_KEY, fault.alias("fault")).count())
    mat_totals = counts.groupBy(*MAT_KEY).agg(
        count("fault").alias("n_mat_faults"), F.sum("count").alias("n_mat_readings")
    )
    faults = counts.filter("fault IS NOT NULL").select(*MAT_KEY, "fault.*")
    return Lookup(mat_totals.filter("n_mat_faults > 0"), MAT_KEY).onto(faults)


def find_unmatched_passings(
    entries: DataFrame, passings: DataFrame, course_splits: DataFrame
) -> DataFrame:
    """Return current passings with no matching entry or course checkpoint, with a suggested match for each.

    `likely_event_id` is the passing's own event if the athlete is entered in it, otherwise their only event in the
    race. `likely_split_name` is that event's checkpoint with the same label, ignoring case and surrounding spaces.
    Each is null when there is no unique match. `fills_gap` is true if the passing has a net time and the athlete
    has none at the suggested checkpoint.
    """
    current = materialize(current_passings(passings, "net_time_ms"))
    athlete_events = entries.groupBy("athlete_id", "race_id").agg(
        collect_set("event_id").alias("events")
    )
    checkpoints = course_splits.select(*CHECKPOINT_KEY).distinct()
    enriched = Lookup(
        checkpoints.withColumn("is_on_course", lit(True)), CHECKPOINT_KEY
    ).onto(
        balanced_join(current, athlete_events, ["athlete_id", "race_id"], "left"),
        "left",
    )
    has_entry = array_contains("events", col("event_id")).eqNullSafe(True)
    sole_event = when(size("events") == 1, col("events")[0])
    unmatched = enriched.filter(~has_entry | isnull("is_on_course")).select(
        *current.columns,
        when(has_entry, "off_course").otherwise("no_entry").alias("reason"),
        when(has_entry, col("event_id")).otherwise(sole_event).alias("likely_event_id"),
        normalize_text("split_name").alias("label"),
    )

    renames = {"event_id": "likely_event_id", "split_name": "likely_split_name"}
    label_lookup = checkpoints.groupBy(
        "event_id", normalize_text("split_name").alias("label")
    ).agg(expr("if(count(*) = 1, min(split_name), NULL) AS split_name"))
    suggestions = Lookup(
        label_lookup.withColumnsRenamed(renames), ["likely_event_id", "label"]
    ).onto(unmatched, "left")
    timed_passings = current.filter("net_time_ms IS NOT NULL").selectExpr(
        *PASSING_KEY, "true AS is_taken"
    )
    joined = balanced_join(
        materialize(suggestions),
        timed_passings.withColumnsRenamed(renames),
        ["athlete_id", "race_id", *renames.values()],
        "left",
    )
    fills_gap = "net_time_ms IS NOT NULL AND likely_split_name IS NOT NULL AND is_taken IS NULL AS fills_gap"
    return joined.selectExpr(*current.columns, "reason", *renames.values(), fills_gap)
