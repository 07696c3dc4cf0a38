"""Streaming jobs that ingest live readings and derive results per runner and per timing mat."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, window

from splitline.functions.times import MICROS_PER_SECOND
from splitline.model import (
    CHECKPOINT_KEY,
    DISQUALIFIED,
    ENTRY_KEY,
    MAT_KEY,
    PASSING_KEY,
    START,
)
from splitline.operators.cohort import with_placement_fault
from splitline.operators.current import current_passings, distinct_entries, deduplicate
from splitline.operators.groups import top_n_per_group
from splitline.operators.joins import Lookup, salted_join
from splitline.operators.segments import with_segment_times
from splitline.sources.keyed_table import KeyedTable
from splitline.sources.schemas import SCHEMAS, to_ddl, string_columns_ddl
from splitline.streaming.live import LiveJob
from splitline.workspace import materialize, run_concurrently

LATE_AFTER_SEC = 600
FLOW_WINDOW = "5 minutes"
LEADERBOARD_SIZE = 10

_DELAY_SEC_SQL = (
    f"(unix_micros(received_at) - unix_micros(raw_time)) / {MICROS_PER_SECOND}"
)


class LiveIngest(LiveJob):
    """Deduplicate and validate readings, routing each to `accepted` or to `quarantine` with a rejection reason."""

    name = "ingest"
    output_mode = "append"
    _SCHEMA = f"{to_ddl(SCHEMAS['passings'])}, outcome string, is_late boolean"

    @property
    def accepted(self) -> KeyedTable:
        return self.table("accepted", self._SCHEMA)

    @property
    def quarantine(self) -> KeyedTable:
        return self.table("quarantine", self._SCHEMA)

    def changes(self) -> DataFrame:
        return deduplicate(self.stream("passings"), ["passing_id"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        outcome_sql = """coalesce(fault, CASE WHEN net_time_ms IS NULL THEN 'no_time'
                                          WHEN net_time_ms < 0 THEN 'negative_time' ELSE 'accepted' END) AS outcome"""
        is_late_sql = f"coalesce({_DELAY_SEC_SQL} > {LATE_AFTER_SEC}, false) AS is_late"
        flagged_df = with_placement_fault(
            batch_df, self.entries_for(batch_df), self.course_splits
        )
        validated_df = materialize(flagged_df.selectExpr("*", outcome_sql, is_late_sql))
        run_concurrently(
            self.spark,
            [
                lambda: self.accepted.commit(
                    batch_id, validated_df.filter("outcome = 'accepted'")
                ),
                lambda: self.quarantine.commit(
                    batch_id, validated_df.filter("outcome <> 'accepted'")
                ),
            ],
        )

    def result(self) -> DataFrame:
        readings_df = self.accepted.read().unionByName(self.quarantine.read())
        return readings_df.select(
            "passing_id", *PASSING_KEY, "net_time_ms", "outcome", "is_late"
        )


class LiveSegments(LiveJob):
    """Maintain segment times. A reading can affect adjacent segments, so its whole entry is recomputed."""

    name = "segments"
    output_mode = "append"
    _READING = ("passing_id", "net_time_ms", "distance_m")

    @property
    def segments(self) -> KeyedTable:
        values_ddl = "passing_id bigint, net_time_ms bigint, distance_m double, prev_split string, time_split_sec double"
        return self.table(
            "segments", f"{string_columns_ddl(PASSING_KEY)}, {values_ddl}", ENTRY_KEY
        )

    def changes(self) -> DataFrame:
        return self.stream("passings").select(*PASSING_KEY, *self._READING)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        existing_df = self.segments.read(
            before=batch_id, only=batch_df.select(*ENTRY_KEY)
        ).select(*batch_df.columns)
        self.segments.commit(
            batch_id,
            with_segment_times(
                current_passings(batch_df.unionByName(existing_df), *self._READING)
            ),
        )

    def result(self) -> DataFrame:
        return self.segments.read().select(
            *PASSING_KEY, "passing_id", "prev_split", "time_split_sec"
        )


class LiveFlow(LiveJob):
    """Aggregate reading counts and arrival delays per timing mat and event-time window."""

    name = "flow"

    @property
    def windows(self) -> KeyedTable:
        values_ddl = "window_start timestamp, n_readings bigint, n_late bigint, max_delay_sec double"
        return self.table(
            "windows",
            f"{string_columns_ddl(MAT_KEY)}, {values_ddl}",
            [*MAT_KEY, "window_start"],
        )

    def changes(self) -> DataFrame:
        timed_df = self.stream("passings").filter("raw_time IS NOT NULL")
        delays_df = timed_df.selectExpr(
            "passing_id", *MAT_KEY, "raw_time", f"{_DELAY_SEC_SQL} AS delay"
        )
        readings_df = deduplicate(delays_df, ["passing_id"])
        counts_df = readings_df.groupBy(*MAT_KEY, window("raw_time", FLOW_WINDOW)).agg(
            expr("count(*) AS n_readings"),
            expr(f"count_if(delay > {LATE_AFTER_SEC}) AS n_late"),
            expr("max(delay) AS max_delay_sec"),
        )
        return counts_df.withColumn("window_start", col("window.start")).drop("window")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.windows.commit(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.windows.read()


class LiveLeaderboard(LiveJob):
    """Maintain a leaderboard by gun time for each checkpoint.

    Each batch is merged with the stored leaders. All current times are also stored, because revising a
    leader's time can promote any other runner. Only such a revision requires reading all times for that mat.
    """

    name = "leaderboard"

    @property
    def times(self) -> KeyedTable:
        return self.table(
            "times", f"{string_columns_ddl(PASSING_KEY)}, time_ms bigint", PASSING_KEY
        )

    @property
    def boards(self) -> KeyedTable:
        return self.table(
            "boards",
            f"{string_columns_ddl(MAT_KEY)}, place int, athlete_id string, time_ms bigint",
            MAT_KEY,
        )

    def changes(self) -> DataFrame:
        return current_passings(
            self.stream("passings").filter(col("split_name") != START), "time_ms"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        eligible_entries_df = distinct_entries(
            self.entries_for(batch_df).filter(
                ~col("entry_status").eqNullSafe(DISQUALIFIED)
            )
        )
        on_course_df = salted_join(
            batch_df,
            self.course_splits.select(*CHECKPOINT_KEY),
            CHECKPOINT_KEY,
            "left_semi",
        )
        updates_df = materialize(
            on_course_df.join(eligible_entries_df, ENTRY_KEY, "left_semi")
        )
        self.times.commit(batch_id, updates_df)

        affected_mats_df = updates_df.select(*MAT_KEY)
        previous_leaders_df = materialize(
            self.boards.read(before=batch_id, only=affected_mats_df).drop("place")
        )
        candidates_df = previous_leaders_df.unionByName(updates_df)
        mats_to_recompute = Lookup(
            previous_leaders_df.join(updates_df, PASSING_KEY, "left_semi")
            .select(*MAT_KEY)
            .distinct(),
            MAT_KEY,
        )
        if not mats_to_recompute.is_empty:
            candidates_df = mats_to_recompute.onto(
                candidates_df, "left_anti"
            ).unionByName(self.times.read(only=mats_to_recompute.table))
        order_by = ["time_ms", "athlete_id"]
        leaders_df = top_n_per_group(
            candidates_df.filter("time_ms > 0"),
            MAT_KEY,
            order_by,
            LEADERBOARD_SIZE,
            "place",
        )
        self.boards.commit(batch_id, leaders_df, replacing=affected_mats_df)

    def result(self) -> DataFrame:
        return self.boards.read()


class LiveAlerts(LiveJob):
    """Raise an alert when a runner has no reading at a checkpoint but has one at a later checkpoint.

    Alerts are derived from per-entry state: the earliest `received_at` at each checkpoint on the course.
    """

    name = "alerts"

    @property
    def alerts(self) -> KeyedTable:
        return self.table(
            "alerts",
            f"{string_columns_ddl(PASSING_KEY)}, raised_at timestamp, cleared_at timestamp",
            ENTRY_KEY,
        )

    def changes(self) -> DataFrame:
        timed_df = self.stream("passings").filter("net_time_ms IS NOT NULL")
        return self.courses.fold(timed_df, seen_at="min(if({here}, received_at, NULL))")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        checkpoints_df = self.courses.lay_out(batch_df).selectExpr(
            "*", "posexplode(labels) AS (position, split_name)"
        )
        alerts_df = checkpoints_df.selectExpr(
            *PASSING_KEY,
            "array_min(slice(seen_at, position + 2, size(seen_at))) AS raised_at",
            "seen_at[position] AS cleared_at",
        ).filter(
            "raised_at IS NOT NULL AND (cleared_at IS NULL OR cleared_at > raised_at)"
        )
        self.alerts.commit(batch_id, alerts_df, replacing=batch_df)

    def result(self) -> DataFrame:
        return self.alerts.read()


def stream_ingest_passings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest live readings exactly once, validating each against the entries and courses."""
    return LiveIngest(spark, data_dir, out_dir).catch_up()


def stream_segment_times(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Keep segment times up to date, handling late, out-of-order and revised readings."""
    return LiveSegments(spark, data_dir, out_dir).catch_up()


def stream_checkpoint_flow(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count total and late readings per timing mat in five-minute tumbling windows."""
    return LiveFlow(spark, data_dir, out_dir).catch_up()


def stream_leaderboard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a live top ten by gun time at each checkpoint, accounting for revised readings."""
    return LiveLeaderboard(spark, data_dir, out_dir).catch_up()


def stream_missed_checkpoint_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Raise an alert when a runner is seen past a checkpoint with no time for it, and clear it if the time arrives."""
    return LiveAlerts(spark, data_dir, out_dir).catch_up()
