"""Build the split matrix: one row per entry and one column per split, holding segment times in seconds."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    expr,
    forall,
    get,
    lit,
    max_by,
    min_by,
    posexplode,
    raise_error,
    when,
)

from splitline.functions.measures import reported, speed_stddev, speed_kmh
from splitline.model import ENTRY_KEY, PASSING_KEY, ROAD_KINDS, STUDY_SPLITS
from splitline.operators.cohort import complete_entries, prune_to_studied_events
from splitline.operators.course import Courses
from splitline.operators.current import current_passings_by_entry
from splitline.operators.people import attach_age
from splitline.operators.segments import (
    drop_null_segments,
    drop_start,
    with_segment_times,
)
from splitline.workspace import materialize

# Distances used for the studies' speed metrics: cumulative from the start, with the marathon distance at the finish
# of every event. Dividing them by segment times gives a metric for comparing runners, not a physical speed.
STUDY_KILOMETRES = {"5K": 5, "10K": 10, "15K": 15, "20K": 20, "Meta": 42.195}
# Leg lengths of a half marathon, which give true speeds.
HALF_MARATHON_LEG_KILOMETRES = {"5K": 5, "10K": 5, "15K": 5, "20K": 5, "Meta": 1.0975}


def column_names(template: str, splits: Sequence[str]) -> list[str]:
    """Return one sanitized column name per split, e.g. `seg_{}` gives `seg_km_12_5` for `Km 12.5`."""
    names = [
        template.format(re.sub(r"[^a-z0-9]+", "_", split.lower())) for split in splits
    ]
    if len(set(names)) < len(names):
        raise ValueError(f"The splits {list(splits)} don't give distinct column names")
    return names


def segment_columns(splits: Sequence[str] = STUDY_SPLITS) -> list[str]:
    return column_names("seg_{}", splits)


def timed_segments(passings: DataFrame, cohort: DataFrame) -> DataFrame:
    """Compute non-null segments after the start from raw passings, joined to the distinct entries in `cohort`.

    Other entries' passings are dropped before sorting by time. Passings are already sorted by entry, so a sort-merge
    join is hinted. Otherwise Spark may choose a broadcast based on file size, giving every task the whole cohort.
    """
    current = current_passings_by_entry(passings, "net_time_ms", "distance_m")
    return drop_null_segments(
        drop_start(with_segment_times(current.join(cohort.hint("merge"), ENTRY_KEY)))
    )


def study_matrix(
    entries: DataFrame,
    passings: DataFrame,
    kinds: Sequence[str] = ROAD_KINDS,
    splits: Sequence[str] = STUDY_SPLITS,
) -> DataFrame:
    """Build the split matrix, including `event_std`, for the complete entries of the given event kinds."""
    segments = timed_segments(passings, complete_entries(entries, kinds))
    # This filter drops no segments, but Spark pushes it down to the scan, so other events' passings are never shuffled.
    # Filtering the passings directly would lower their row count and result in fewer, larger partitions.
    return pivot_splits(
        prune_to_studied_events(segments, entries, kinds),
        splits,
        [*ENTRY_KEY, "event_std"],
    )


def build_course_matrix(
    cohort: DataFrame, passings: DataFrame, courses: Courses
) -> DataFrame:
    """Return each entry's segments as a `seconds` array, aligned with its event's checkpoint `labels` in `courses`."""
    aggregated = courses.fold(
        timed_segments(passings, cohort),
        seconds="max(if({here}, time_split_sec, NULL))",
    )
    return courses.lay_out(aggregated, "seconds").select(
        *ENTRY_KEY, "labels", "seconds"
    )


def pivot_splits(
    segments: DataFrame,
    splits: Sequence[str] = STUDY_SPLITS,
    keys: Sequence[str] = ENTRY_KEY,
) -> DataFrame:
    """Pivot from long to wide. A split with no data becomes a null column; multiple values per cell raise an error."""
    duplicate_error = raise_error(
        concat_ws(" ", lit("Several segments at one split for"), *keys)
    )
    split_name = col("split_name")
    seconds = col("time_split_sec")
    agg_exprs = []
    for split, name in zip(splits, segment_columns(splits)):
        value = when(split_name == split, seconds)
        agg_exprs.append(
            when(count(value) > 1, duplicate_error).otherwise(F.max(value)).alias(name)
        )
    return segments.groupBy(*keys).agg(*agg_exprs)


def unpivot_splits(
    matrix: DataFrame,
    splits: Sequence[str] = STUDY_SPLITS,
    keys: Sequence[str] = ENTRY_KEY,
) -> DataFrame:
    """Unpivot from wide to long, dropping null cells. `position` is the split's index in `splits`."""
    cells = matrix.select(
        *keys,
        posexplode(array(*segment_columns(splits))).alias("position", "time_split_sec"),
    )
    return drop_null_segments(with_split_names(cells, splits))


def with_split_names(
    cells: DataFrame, splits: Sequence[str] = STUDY_SPLITS
) -> DataFrame:
    """Add the `split_name` for each cell's `position`."""
    return cells.withColumn("split_name", get(lit(list(splits)), "position"))


def complete_cases(df: DataFrame, array_column: str = "seconds") -> DataFrame:
    """Return the rows with no null elements in `array_column`."""
    return df.filter(forall(array_column, lambda value: value.isNotNull()))


def missingness_summary(
    matrix: DataFrame,
    by: Sequence[str] = ("race_id",),
    splits: Sequence[str] = STUDY_SPLITS,
) -> DataFrame:
    """Count each group's complete and incomplete rows, and the nulls in each segment column."""
    columns = segment_columns(splits)
    has_missing = " OR ".join(f"{column} IS NULL" for column in columns)
    counts = [
        "count(*) AS n_rows",
        f"count_if({has_missing}) AS n_rows_with_gap",
        f"count_if(NOT ({has_missing})) AS n_complete",
        *(
            f"count_if({column} IS NULL) AS {name}"
            for column, name in zip(columns, column_names("missing_{}", splits))
        ),
    ]
    return matrix.groupBy(*by).agg(*map(expr, counts))


def with_split_speeds(
    matrix: DataFrame, kilometres: Mapping[str, float] = STUDY_KILOMETRES
) -> DataFrame:
    """Add `vel_<split>_kmh` for each split in `kilometres`, and their standard deviation as `split_consistency_std`."""
    splits = list(kilometres)
    speed_columns = column_names("vel_{}_kmh", splits)
    speeds = (
        speed_kmh(float(km), col(column))
        for km, column in zip(kilometres.values(), segment_columns(splits))
    )
    stddev = speed_stddev(f"array({', '.join(speed_columns)})")
    return matrix.withColumns(dict(zip(speed_columns, speeds))).withColumn(
        "split_consistency_std", stddev
    )


def build_runner_features(
    matrix: DataFrame,
    passings: DataFrame,
    athletes: DataFrame,
    kilometres: Mapping[str, float] = STUDY_KILOMETRES,
) -> DataFrame:
    """Return `age_at_race` and the speed features from `with_split_speeds` for each matrix row."""
    return with_split_speeds(
        attach_age(materialize(matrix), passings, athletes), kilometres
    ).select(
        *ENTRY_KEY,
        "age_at_race",
        *column_names("vel_{}_kmh", list(kilometres)),
        reported("split_consistency_std"),
    )


def conflicting_readings(passings: DataFrame) -> DataFrame:
    """The splits at which an entry has different readings. Copies of one reading are no conflict."""
    first_and_latest = passings.groupBy(*PASSING_KEY).agg(
        F.min("passing_id").alias("first_passing_id"),
        F.max("passing_id").alias("current_passing_id"),
        min_by("net_time_ms", "passing_id").alias("first_net_time_ms"),
        max_by("net_time_ms", "passing_id").alias("current_net_time_ms"),
    )
    return first_and_latest.filter("first_passing_id < current_passing_id")
