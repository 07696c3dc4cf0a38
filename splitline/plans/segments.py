"""Derive segment times and the split matrix from cumulative checkpoint times."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_distinct, expr, get
from pyspark.sql.types import DayTimeIntervalType

from splitline.functions.measures import reported
from splitline.functions.times import duration_to_seconds, format_duration
from splitline.model import (
    ENTRY_KEY,
    HALF_MARATHON,
    PASSING_KEY,
    ROAD_KINDS,
    STUDY_SPLITS,
)
from splitline.operators.cohort import (
    complete_entries,
    filter_race,
    join_entries,
    join_entries_by_event,
)
from splitline.operators.current import (
    current_passings_by_entry,
    current_passings,
    repartition_by_entry,
)
from splitline.operators.groups import apply_per_group
from splitline.operators.holdout import scaled_matrix
from splitline.operators.matrix import (
    conflicting_readings,
    missingness_summary,
    study_matrix,
    timed_segments,
    unpivot_splits,
)
from splitline.operators.segments import (
    find_negative_segments,
    with_segment_durations,
    with_segment_times,
)
from splitline.plans.inputs import read_matrix
from splitline.sources.sinks import resolve_output_folder, write_table
from splitline.sources.tables import SchemaError, read_table, read_tables


def segment_times(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """For each current passing, compute the seconds elapsed since the entry's previous passing.

    Writes the passings with their segment times to `segments`, and the negative ones to `negative_segments`.
    """
    folder = resolve_output_folder(spark, data_dir, out_dir)
    passings = current_passings(
        repartition_by_entry(read_table(spark, data_dir, "passings"))
    )
    segments = write_table(with_segment_times(passings), folder, "segments")
    write_table(find_negative_segments(segments), folder, "negative_segments")
    return segments.selectExpr(
        *PASSING_KEY,
        "passing_id",
        "net_time_ms / 1000 AS net_time_sec",
        "first_split",
        "prev_split",
        "prev_net_time_ms / 1000 AS prev_net_time_sec",
        "time_split_sec",
    )


def segments_from_durations(passings: DataFrame, out_dir: str) -> DataFrame:
    """Compute segment times from an interval-typed `net_time`, in seconds and formatted as hours, minutes and seconds.

    Writes the passings with their segment durations to `segments`, and the negative ones to `negative_segments`.
    """
    if not any(
        f.name == "net_time" and isinstance(f.dataType, DayTimeIntervalType)
        for f in passings.schema
    ):
        raise SchemaError("The passings need a day-time interval called net_time")
    current_passings = current_passings_by_entry(passings, "net_time", "distance_m")
    net_time = col("net_time")
    segment = col("segment")
    time_columns = {
        "net_time_sec": duration_to_seconds(net_time),
        "time_split_sec": duration_to_seconds(segment),
        "net_time_text": format_duration(net_time),
        "segment_text": format_duration(segment),
    }
    segments = write_table(
        with_segment_durations(current_passings).withColumns(time_columns),
        out_dir,
        "segments",
    )
    write_table(segments.filter("time_split_sec < 0"), out_dir, "negative_segments")
    return segments.select(*PASSING_KEY, "prev_split", *time_columns)


def negative_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the passings with a negative segment time."""
    passings = current_passings(
        read_table(spark, data_dir, "passings"), "net_time_ms", "distance_m"
    )
    # Filtering early is safe: negative net times sort first, so no other row affects their segments.
    return find_negative_segments(
        with_segment_times(passings.filter("net_time_ms < 0"))
    )


def mean_segment_times(
    spark: SparkSession,
    data_dir: str,
    race_id: str | None = None,
    kinds: Sequence[str] = (HALF_MARATHON,),
) -> DataFrame:
    """Compute the mean time per race and segment over complete entries of the given event kinds."""
    entries, passings = (
        filter_race(table, race_id)
        for table in read_tables(spark, data_dir, "entries", "passings")
    )
    segments = timed_segments(passings, complete_entries(entries, kinds))
    return segments.groupBy("race_id", "split_name").agg(
        count("*").alias("n_entries"), avg("time_split_sec").alias("mean_sec")
    )


def split_matrix(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    kinds: Sequence[str] = ROAD_KINDS,
    splits: Sequence[str] = STUDY_SPLITS,
    strict: bool = False,
) -> DataFrame:
    """Build the matrix of segment times, in seconds, for complete entries of the given event kinds.

    If an entry has conflicting readings at a split, the latest is used. Conflicts are written to the
    `conflicting_readings` table, and raise a `ValueError` if `strict` is set.
    """
    entries, passings = read_tables(spark, data_dir, "entries", "passings")
    folder = resolve_output_folder(spark, data_dir, out_dir)
    conflicts = join_entries(
        conflicting_readings(passings), complete_entries(entries, kinds)
    )
    conflicts = write_table(conflicts, folder, "conflicting_readings")
    if strict and not conflicts.isEmpty():
        raise ValueError(
            f"Entries have different readings at one split; see conflicting_readings in {folder}"
        )
    return study_matrix(entries, passings, kinds, splits)


def matrix_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matrix rows and missing values per race, to show how much data is available for a study."""
    return missingness_summary(read_matrix(spark, data_dir))


def standardized_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-score the matrix cells within each race and split, including the mean and scale for the inverse transform."""
    matrix = read_matrix(spark, data_dir)
    cells = unpivot_splits(
        apply_per_group(matrix, ["race_id"], scaled_matrix),
        keys=[*ENTRY_KEY, "means", "scales", "z"],
    )
    return cells.select(
        *PASSING_KEY,
        "time_split_sec",
        get("means", "position").alias("mean_sec"),
        get("scales", "position").alias("scale_sec"),
        reported(get("z", "position"), "z"),
    )


def event_join_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passings duplicated or wrongly matched when the cohort join key is athlete and event, without race."""
    entries, passings = read_tables(spark, data_dir, "entries", "passings")
    cohort_keys = complete_entries(entries).select(*ENTRY_KEY)
    split_counts = passings.groupBy(*ENTRY_KEY).agg(
        count_distinct("split_name").alias("n")
    )
    joined = join_entries_by_event(
        split_counts.join(
            cohort_keys.selectExpr("*", "true AS is_own"), ENTRY_KEY, "left"
        ),
        cohort_keys,
    )
    return joined.groupBy("race_id").agg(
        expr("sum(n) AS n_passings"),
        expr("sum(n * n_matches) AS n_by_event"),
        expr("sum(if(is_own, n, 0)) AS n_by_entry"),
        expr("sum(if(is_own IS NULL AND n_matches > 0, n, 0)) AS n_admitted_wrongly"),
    )
