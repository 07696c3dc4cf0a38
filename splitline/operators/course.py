"""Alignment of timing readings with course checkpoints.

A *timeline* has one row per entry, with arrays in course order: the checkpoints' `labels` and
`distances`, and the latest reading at each. A *leg* connects two adjacent checkpoints and is named
after its end checkpoint. A leg is *known* if both ends have a net time and the end time is greater.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, broadcast, expr, get

from splitline.model import CHECKPOINT_KEY, ENTRY_KEY
from splitline.operators.current import distinct_entries
from splitline.operators.joins import broadcast_row_limit
from splitline.workspace import materialize_with_metrics


class Courses:
    """Lookup of each event's checkpoints, ordered by distance and then by label."""

    def __init__(self, course_splits: DataFrame):
        sorted_checkpoints = expr(
            "sort_array(collect_set(struct(distance_m, split_name))) AS course"
        )
        layouts = course_splits.groupBy("event_id").agg(sorted_checkpoints)
        layouts, metrics = materialize_with_metrics(
            layouts.selectExpr(
                "event_id",
                "course.split_name AS labels",
                "course.distance_m AS distances",
            ),
            longest=expr("coalesce(max(size(labels)), 0)"),
            n_checkpoints=expr("coalesce(sum(size(labels)), 0)"),
        )
        self.max_checkpoints = max(metrics["longest"], 2)
        self.max_legs = self.max_checkpoints - 1
        self.layouts = layouts
        self._fits = metrics["n_checkpoints"] <= broadcast_row_limit(layouts)

    def locate(self, passings: DataFrame) -> DataFrame:
        """Add each passing's zero-based course `position`, dropping passings whose split is not on the course."""
        checkpoints = self.layouts.selectExpr(
            "event_id", "posexplode(labels) AS (position, split_name)"
        )
        return passings.join(self._shared(checkpoints), CHECKPOINT_KEY)

    def fold(self, passings: DataFrame, **aggregates: str) -> DataFrame:
        """Aggregate to one row per entry, with one array per aggregate, indexed by course position.

        In each SQL template, `{here}` expands to a predicate matching the rows at that position. The aggregation
        state per entry has a fixed size, so duplicates and revisions are combined before the only shuffle.
        """
        array_cols = []
        for name, template in aggregates.items():
            elements = (
                template.format(here=f"position = {position}")
                for position in range(self.max_checkpoints)
            )
            array_cols.append(expr(f"array({', '.join(elements)}) AS {name}"))
        return self.locate(passings).groupBy(*ENTRY_KEY).agg(*array_cols)

    def current_readings(
        self, passings: DataFrame, columns: Sequence[str] = ("net_time_ms",)
    ) -> DataFrame:
        """Aggregate `columns` from the latest passing at each checkpoint into per-entry arrays."""
        return self.fold(
            passings,
            **{
                name: f"max_by({name}, if({{here}}, passing_id, NULL))"
                for name in columns
            },
        )

    def lay_out(self, df: DataFrame, *array_cols: str) -> DataFrame:
        """Add `labels` and `distances`, trim `array_cols` to the course length, and drop entries without a course."""
        null_array = f"array_repeat(NULL, {self.max_checkpoints})"
        trimmed_cols = {
            name: expr(f"slice(coalesce({name}, {null_array}), 1, size(labels))")
            for name in array_cols
        }
        return df.join(self._shared(self.layouts), "event_id").withColumns(trimmed_cols)

    def timelines(
        self,
        entries: DataFrame,
        passings: DataFrame,
        reading_cols: Sequence[str] = ("net_time_ms",),
        entry_columns: Sequence[str] = (),
    ) -> DataFrame:
        """Build a timeline for each distinct entry that has a course, with an array for each of `reading_cols`."""
        readings = self.current_readings(passings, reading_cols)
        return self.lay_out(
            distinct_entries(entries, *entry_columns).join(readings, ENTRY_KEY, "left"),
            *reading_cols,
        )

    def name_legs(self, legs: DataFrame) -> DataFrame:
        """Add the `split_name` of the end checkpoint for the leg at each row's `position`."""
        with_labels = legs.join(
            self._shared(self.layouts.select("event_id", "labels")), "event_id"
        )
        return with_labels.selectExpr("*", "labels[position + 1] AS split_name").drop(
            "labels"
        )

    def _shared(self, df: DataFrame) -> DataFrame:
        return broadcast(df) if self._fits else df


def leg_seconds() -> Column:
    """Return a timeline's array of leg durations in seconds, with null for unknown legs."""
    return expr(
        """transform(slice(net_time_ms, 2, size(labels)),
                     (arrival, i) -> if(arrival > net_time_ms[i], (arrival - net_time_ms[i]) / 1000, NULL))"""
    )


def clock_micros() -> Column:
    """Convert a timeline's `raw_time` array to microseconds since the Unix epoch."""
    return expr("transform(raw_time, instant -> unix_micros(instant))")


def timed_positions(array_col: str = "net_time_ms") -> Column:
    """Return the positions of the non-null elements in a timeline's `array_col`."""
    return expr(
        f"array_compact(transform({array_col}, (reading, i) -> if(reading IS NULL, NULL, i)))"
    )


def reading_at(label: str, array_col: str = "net_time_ms") -> Column:
    """Return the element of a timeline's `array_col` at checkpoint `label`, or null if it is not on the course."""
    return get(array_col, (array_position("labels", label) - 1).cast("int"))


def known_legs(timelines: DataFrame, *columns: str) -> DataFrame:
    """Return one row per entry and known leg, with its distance, duration, actual speed and timeline `columns`."""
    exploded = timelines.selectExpr(
        "*", "posexplode(net_time_ms) AS (position, arrival_ms)"
    )
    legs = exploded.filter("arrival_ms > get(net_time_ms, position - 1)").selectExpr(
        *ENTRY_KEY,
        *columns,
        "labels[position] AS split_name",
        "labels[position - 1] AS from_split",
        "distances[position] - distances[position - 1] AS leg_m",
        "(arrival_ms - net_time_ms[position - 1]) / 1000 AS leg_sec",
    )
    return legs.selectExpr("*", "3.6D * leg_m / leg_sec AS speed_kmh")


def split_into_stretches(timelines: DataFrame) -> DataFrame:
    """Split each timeline at its timed checkpoints, returning one row per stretch from `from_pos` to `to_pos`.

    The first stretch starts at position -1 and the last ends one position past the finish. Any
    checkpoints strictly inside a stretch are missing a net time.
    """
    with_positions = timelines.withColumn("timed", timed_positions())
    stretches = with_positions.selectExpr(
        "*", "posexplode(timed || array(size(labels))) AS (piece, to_pos)"
    )
    return stretches.selectExpr(
        "*", "coalesce(get(timed, piece - 1), -1) AS from_pos"
    ).drop("piece")


def missing_runs(timelines: DataFrame) -> DataFrame:
    """Return one row per run of consecutive missing checkpoints, with its bounds, length and location on the course."""
    return (
        split_into_stretches(timelines)
        .filter("to_pos - from_pos > 1")
        .selectExpr(
            *ENTRY_KEY,
            "labels[from_pos + 1] AS first_missing",
            "labels[to_pos - 1] AS last_missing",
            "to_pos - from_pos - 1 AS n_splits",
            """CASE WHEN from_pos < 0 THEN if(to_pos = size(labels), 'whole', 'leading')
                    ELSE if(to_pos = size(labels), 'trailing', 'inner') END AS gap_kind""",
        )
    )


def timed_stretches(timelines: DataFrame) -> DataFrame:
    """Return the stretches between two timed checkpoints, with the label, distance (m) and time (ms) of both ends."""
    arrays = {"split": "labels", "m": "distances", "ms": "net_time_ms"}
    exprs = (
        f"get({array}, {end}_pos) AS {end}_{suffix}"
        for end in ("from", "to")
        for suffix, array in arrays.items()
    )
    return (
        split_into_stretches(timelines)
        .filter("from_pos >= 0 AND to_pos < size(labels)")
        .selectExpr("*", *exprs)
    )


def missing_split_stats(timelines: DataFrame) -> DataFrame:
    """Add the total (`n_missing`) and maximum consecutive (`longest_run`) number of checkpoints without a net time."""
    longest_run_expr = """aggregate(
        net_time_ms, struct(0 AS run, 0 AS longest),
        (so_far, ms) -> if(ms IS NULL,
                           struct(so_far.run + 1 AS run, greatest(so_far.longest, so_far.run + 1) AS longest),
                           struct(0 AS run, so_far.longest AS longest))
    ).longest"""
    return timelines.selectExpr(
        "*",
        "size(filter(net_time_ms, ms -> ms IS NULL)) AS n_missing",
        f"{longest_run_expr} AS longest_run",
    )
