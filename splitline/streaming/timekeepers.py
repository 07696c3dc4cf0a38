"""Streaming jobs that process the timekeepers' issue log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from splitline.model import PASSING_KEY, TIME_ISSUE
from splitline.operators.corrections import LOG_ORDER, get_time_corrections
from splitline.operators.current import deduplicate
from splitline.operators.joins import salted_join
from splitline.operators.sessions import MAX_PAUSE_SEC, sessionize_issues
from splitline.sources.keyed_table import KeyedTable
from splitline.sources.schemas import string_columns_ddl
from splitline.streaming.live import LiveJob
from splitline.workspace import materialize_with_metrics


class LiveCorrectedTimes(LiveJob):
    """Pair the latest correction with the current reading per entry and checkpoint, regardless of arrival order.

    Issues are matched to their times with a stream-stream join. Corrections and readings are both
    aggregated with `max`, so merging a batch into the table is order-independent and idempotent.
    """

    name = "corrected_times"
    output_mode = "append"

    @property
    def times(self) -> KeyedTable:
        values_ddl = """correction struct<logged_at: timestamp, issue_no: bigint, event_pos: int, time_ms: bigint>,
                    reading struct<passing_id: bigint, time_ms: bigint>"""
        return self.table(
            "times", f"{string_columns_ddl(PASSING_KEY)}, {values_ddl}", PASSING_KEY
        )

    def changes(self) -> DataFrame:
        attempts_df = get_time_corrections(
            self.stream("issues"), self.stream("issue_times")
        )
        corrections_df = attempts_df.select(
            *PASSING_KEY, struct(*LOG_ORDER, "time_ms").alias("correction")
        )
        readings_df = self.stream("passings").select(
            *PASSING_KEY, struct("passing_id", "time_ms").alias("reading")
        )
        return corrections_df.unionByName(readings_df, allowMissingColumns=True)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        combined_df = batch_df.unionByName(
            self.times.read(before=batch_id, only=batch_df.select(*PASSING_KEY))
        )
        latest_aggs = (F.max(name).alias(name) for name in ("correction", "reading"))
        self.times.commit(batch_id, combined_df.groupBy(*PASSING_KEY).agg(*latest_aggs))

    def result(self) -> DataFrame:
        return (
            self.times.read()
            .filter("correction IS NOT NULL")
            .selectExpr(
                *PASSING_KEY,
                "correction.issue_no",
                "correction.time_ms AS corrected_ms",
                "reading.passing_id",
                "reading.time_ms AS read_ms",
                "correction.time_ms - reading.time_ms AS shift_ms",
            )
        )


class LiveSessions(LiveJob):
    """Sessionize issues per race. Late issues can merge sessions, so each batch recomputes those within the session gap."""

    name = "sessions"
    output_mode = "append"

    @property
    def issues(self) -> KeyedTable:
        return self.table(
            "issues",
            "race_id string, logged_at timestamp, athlete_id string, is_time_issue boolean",
        )

    @property
    def sessions(self) -> KeyedTable:
        values_ddl = "first_at timestamp, last_at timestamp, n_issues bigint, n_time_issues bigint, n_athletes bigint"
        return self.table("sessions", f"race_id string, {values_ddl}", ["race_id"])

    def changes(self) -> DataFrame:
        timestamped_df = self.stream("issues").filter("logged_at IS NOT NULL")
        issues_df = timestamped_df.selectExpr(
            "issue_no",
            "race_id",
            "logged_at",
            "athlete_id",
            f"issue_type <=> '{TIME_ISSUE}' AS is_time_issue",
        )
        return deduplicate(issues_df, ["issue_no"]).drop("issue_no")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        session_gap = f"INTERVAL {MAX_PAUSE_SEC} SECONDS"
        bounds_sql = (
            f"min(logged_at) - {session_gap} AS reach_from",
            f"max(logged_at) + {session_gap} AS reach_to",
        )
        bounds_df = batch_df.groupBy("race_id").agg(*map(expr, bounds_sql))
        existing_df = salted_join(
            self.sessions.read(before=batch_id, only=batch_df.select("race_id")),
            bounds_df,
            ["race_id"],
        )
        is_affected = expr("last_at >= reach_from AND first_at <= reach_to")
        existing_df, metrics = materialize_with_metrics(
            existing_df, since=F.min(when(is_affected, unix_micros("first_at")))
        )

        issues_df = batch_df
        if metrics["since"] is not None:
            range_aggs = F.min("first_at").alias("since"), F.max("last_at").alias(
                "until"
            )
            affected_ranges_df = (
                existing_df.filter(is_affected).groupBy("race_id").agg(*range_aggs)
            )
            previous_issues_df = self.issues.read(
                before=batch_id, only=affected_ranges_df.select("race_id")
            )
            # Filter on a literal so that predicate pushdown can skip older commits.
            recent_df = previous_issues_df.filter(
                col("logged_at") >= timestamp_micros(lit(metrics["since"]))
            )
            in_range_df = salted_join(
                recent_df, affected_ranges_df, ["race_id"]
            ).filter("logged_at BETWEEN since AND until")
            issues_df = batch_df.unionByName(in_range_df.select(*batch_df.columns))
        self.issues.commit(batch_id, batch_df)
        unaffected_df = existing_df.filter(~is_affected).drop("reach_from", "reach_to")
        self.sessions.commit(
            batch_id, sessionize_issues(issues_df).unionByName(unaffected_df)
        )

    def result(self) -> DataFrame:
        return self.sessions.read()


def stream_corrected_times(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Combine live readings with the timekeepers' corrections, regardless of arrival order."""
    return LiveCorrectedTimes(spark, data_dir, out_dir).catch_up()


def stream_timekeeper_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Group the live issue log into sessions of timekeeper activity per race."""
    return LiveSessions(spark, data_dir, out_dir).catch_up()
