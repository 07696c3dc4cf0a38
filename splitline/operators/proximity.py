"""Proximity joins that find runners who cross the timing mats together.

An entry's clock times at several checkpoints form a point, and runners who stay together are close in
every dimension. Pair search and pack detection both bucket points into a multidimensional grid and join on
the grid square: thousands of runners can share a given second at one mat, but very few do at three or four.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from splitline.functions.times import MICROS_PER_SECOND
from splitline.model import ENTRY_KEY, EVENT_KEY
from splitline.operators.components import connected_components
from splitline.operators.course import clock_micros, timed_positions
from splitline.operators.groups import apply_per_group
from splitline.operators.joins import HotKeySalter, balanced_join
from splitline.workspace import materialize, get_shuffle_partitions

CELLS_PER_SQUARE_SIDE = 8

# Total order on read patterns (the checkpoints where an entry was read): by size, then lexicographically.
_IS_SPARSER_SQL = (
    "if(size(pattern) = size(other), pattern < other, size(pattern) < size(other))"
)
_CLOCK_GAPS_SQL = (
    "array_compact(zip_with(guest_clock, host_clock, (a, b) -> abs(a - b)))"
)


def find_close_pairs(
    timelines: DataFrame, max_gap_sec: float = 1.0, min_shared: int = 4
) -> DataFrame:
    """Return pairs of entries that share at least `min_shared` checkpoints and are within `max_gap_sec` at every one.

    Each pair is emitted exactly once, at its `anchor`: the last `min_shared` checkpoints where both were read.
    The entry with fewer reads is the probe side (`guest`) and looks up the build side (`host`) in nearby grid
    squares. Each entry is replicated to every anchor its read pattern forms with a pattern in the same event.
    The number of patterns is bounded by the course, regardless of the number of runners.
    """
    max_gap_us = round(max_gap_sec * MICROS_PER_SECOND)
    probe, build = _probe_and_build_sides(
        materialize(_checkpoint_reads(timelines, min_shared)), min_shared, max_gap_us
    )
    candidates = _meet(probe, build, [*EVENT_KEY, "anchor"], "guest <> host")
    with_gaps = candidates.withColumns(
        {
            "gaps": expr(_CLOCK_GAPS_SQL),
            "pattern": timed_positions("guest_clock"),
            "other": timed_positions("host_clock"),
        }
    )
    is_canonical_match = f"anchor = {_anchor_sql(min_shared)} AND if(pattern = other, guest < host, {_IS_SPARSER_SQL})"
    return with_gaps.filter(
        f"array_max(gaps) <= {max_gap_us} AND {is_canonical_match}"
    ).selectExpr(
        *EVENT_KEY,
        "least(guest, host) AS athlete_a",
        "greatest(guest, host) AS athlete_b",
        "size(gaps) AS n_shared",
        f"array_max(gaps) / {MICROS_PER_SECOND} AS max_gap_sec",
    )


def find_accompanied_entries(
    timelines: DataFrame, max_gap_sec: float = 1.0, min_shared: int = 4
) -> DataFrame:
    """Return the entries that appear in any pair from `find_close_pairs`, without enumerating the pairs.

    Entries with identical clock times match each other and are deduplicated to a single point for the search.
    Semi joins stop at each point's first match.
    """
    max_gap_us = round(max_gap_sec * MICROS_PER_SECOND)
    point_key = [*EVENT_KEY, "clock"]
    reads = materialize(_checkpoint_reads(timelines, min_shared))
    entry_counts = reads.groupBy(*point_key, "pattern").agg(
        count("*").alias("n_entries")
    )
    points = materialize(
        entry_counts.withColumn("point", monotonically_increasing_id())
    )

    probe, build = _prune_isolated_points(points, min_shared, max_gap_us)
    is_close = f"guest <> host AND array_max({_CLOCK_GAPS_SQL}) <= {max_gap_us} AND size({_CLOCK_GAPS_SQL}) >= {min_shared}"
    matched = (
        points.filter("n_entries > 1")
        .select(*point_key)
        .union(
            _meet(probe, build, EVENT_KEY, is_close, "left_semi").select(
                *EVENT_KEY, "guest_clock"
            )
        )
        .union(
            _meet(build, probe, EVENT_KEY, is_close, "left_semi").select(
                *EVENT_KEY, "host_clock"
            )
        )
    )
    return balanced_join(reads, matched.distinct(), point_key, "left_semi").select(
        *ENTRY_KEY
    )


def detect_packs(
    timelines: DataFrame, max_gap_sec: float = 3.0, n_checkpoints: int = 3
) -> DataFrame:
    """Return the entries that ran in a pack, with `pack_id` (the pack's lowest athlete id) and `pack_size`.

    Two runners share an edge if they are within `max_gap_sec` at `n_checkpoints` consecutive checkpoints.
    A pack is a connected component of that graph.
    """
    members = connected_components(
        _pack_edges(timelines, max_gap_sec, n_checkpoints), EVENT_KEY
    )
    with_packs = apply_per_group(
        members.withColumnRenamed("node", "athlete_id"),
        [*EVENT_KEY, "component"],
        lambda df, groups: groups.totals(
            df, pack_id=F.min("athlete_id"), pack_size=count("*")
        ),
    )
    return with_packs.select(*ENTRY_KEY, "pack_id", "pack_size")


def _checkpoint_reads(timelines: DataFrame, min_shared: int) -> DataFrame:
    reads = timelines.select(
        *ENTRY_KEY,
        clock_micros().alias("clock"),
        timed_positions("raw_time").alias("pattern"),
    )
    return reads.filter(f"size(pattern) >= {min_shared}")


def _probe_and_build_sides(
    reads: DataFrame, min_shared: int, max_gap_us: int
) -> tuple[DataFrame, DataFrame]:
    """Bucket entries per anchor: probe rows go to all squares within `max_gap_us`, build rows only to their own."""
    with_anchors = balanced_join(
        reads,
        _anchors_by_pattern(reads, min_shared, max_gap_us),
        [*EVENT_KEY, "pattern"],
    )

    def assign_squares(side: str, margin: int) -> DataFrame:
        points = with_anchors.selectExpr("*", f"explode({side}_anchors) AS anchor")
        coordinates = [f"clock[anchor[{i}]]" for i in range(min_shared)]
        return _assign_grid_squares(
            points, "anchor", coordinates, "width", margin
        ).selectExpr(
            "square",
            *EVENT_KEY,
            "anchor",
            f"athlete_id AS {side}",
            f"clock AS {side}_clock",
        )

    return assign_squares("guest", max_gap_us), assign_squares("host", 0)


def _prune_isolated_points(
    points: DataFrame, min_shared: int, max_gap_us: int
) -> tuple[DataFrame, DataFrame]:
    """Return the probe and build sides, identified by `point`, keeping only squares shared with another point.

    A point falls in a square at every anchor and is the only point in nearly all of them. Squares are
    therefore matched by hash first, and clock times are joined back only for the remaining points.
    """
    with_anchors = balanced_join(
        points,
        _anchors_by_pattern(points, min_shared, max_gap_us),
        [*EVENT_KEY, "pattern"],
    )
    point_squares = materialize(
        with_anchors.selectExpr(
            "point",
            _squares("guest", min_shared, max_gap_us),
            _squares("host", min_shared, 0),
        )
    )

    def explode_squares(side: str) -> DataFrame:
        return point_squares.select("point", explode(f"{side}_squares").alias("square"))

    def keep_shared_squares(seekers: DataFrame, others: DataFrame) -> DataFrame:
        id_bounds = others.groupBy("square").agg(
            F.min("point").alias("lowest"), F.max("point").alias("highest")
        )
        matched = balanced_join(seekers, id_bounds, ["square"])
        return matched.filter("point <> lowest OR point <> highest").select(
            "point", "square"
        )

    build = materialize(
        keep_shared_squares(explode_squares("host"), explode_squares("guest"))
    )
    probe = keep_shared_squares(explode_squares("guest"), build)
    both_sides = probe.withColumn("role", lit("guest")).unionByName(
        build.withColumn("role", lit("host"))
    )
    with_clocks = materialize(
        both_sides.join(points.select("point", *EVENT_KEY, "clock"), "point")
    )

    def select_side(side: str) -> DataFrame:
        side_df = with_clocks.filter(col("role") == side)
        return side_df.selectExpr(
            "square", *EVENT_KEY, f"point AS {side}", f"clock AS {side}_clock"
        )

    return select_side("guest"), select_side("host")


def _squares(side: str, min_shared: int, margin: int) -> str:
    """Return SQL for the array of hashes of all squares within `margin` of a point, across its anchors for `side`."""
    coordinates = [f"clock[anchor[{i}]]" for i in range(min_shared)]
    indices = [
        f"index_{i}" if margin else f"floor({coord} / width)"
        for i, coord in enumerate(coordinates)
    ]
    squares = f"array(xxhash64({', '.join([*EVENT_KEY, 'anchor', *indices])}))"
    if margin:
        for index, coord in zip(indices, coordinates):
            index_range = f"sequence(floor(({coord} - {margin}) / width), floor(({coord} + {margin}) / width))"
            squares = f"flatten(transform({index_range}, {index} -> {squares}))"
    return f"flatten(transform({side}_anchors, anchor -> {squares})) AS {side}_squares"


def _meet(
    seekers: DataFrame,
    others: DataFrame,
    space: Sequence[str],
    condition: str,
    how: str = "inner",
) -> DataFrame:
    """Join on `square`, the `space` columns and `condition`. For hot squares, salt `seekers` and replicate `others`."""
    salter = HotKeySalter(seekers, ["square"])
    join_key = struct("square", "_lane", *space)
    seekers = salter.deal(seekers).withColumn("place", join_key)
    others = (
        salter.copy(others)
        .withColumn("other_place", join_key)
        .drop("square", "_lane", *space)
    )
    if salter.found:
        # Repartition explicitly: AQE coalesces by input size and would merge the salted partitions into one task.
        n_partitions = get_shuffle_partitions(seekers.sparkSession)
        seekers = seekers.repartition(n_partitions, "place")
        others = others.repartition(n_partitions, "other_place")
    return seekers.join(
        others.hint("merge"), expr(f"place = other_place AND {condition}"), how
    )


def _assign_grid_squares(
    points: DataFrame,
    space: str,
    coordinates: Sequence[str],
    width: str | int,
    margin: int = 0,
) -> DataFrame:
    """Return one row per point and grid square within `margin` of it, with the square's hash in `square`."""
    indices = [f"_index_{i}" for i in range(len(coordinates))]
    for index, coord in zip(indices, coordinates):
        nearby_indices = f"explode(sequence(floor(({coord} - {margin}) / {width}), floor(({coord} + {margin}) / {width})))"
        points = points.withColumn(
            index, expr(nearby_indices if margin else f"floor({coord} / {width})")
        )
    return points.withColumn("square", xxhash64(*EVENT_KEY, space, *indices)).drop(
        *indices
    )


def _anchor_sql(min_shared: int) -> str:
    """Return SQL for the last `min_shared` checkpoints common to `pattern` and `other`; empty if there are too few."""
    return f"slice(array_intersect(pattern, other), -{min_shared}, {min_shared})"


def _anchors_by_pattern(
    reads: DataFrame, min_shared: int, max_gap_us: int
) -> DataFrame:
    """Return the grid `width` and the probe-side and build-side anchors for each event and read pattern."""

    def build_anchors_sql(predicate: str) -> str:
        anchors = f"transform(filter(patterns, other -> {predicate}), other -> {_anchor_sql(min_shared)})"
        return f"filter(array_distinct({anchors}), anchor -> size(anchor) > 0)"

    # Large events use narrow squares to keep the number of runners per square low. Small events use wide
    # squares to avoid probing neighbouring ones.
    width = f"bigint(greatest(2, 100 / pow(count(*), 1 / {min_shared})) * {max(max_gap_us, 1)}) AS width"
    events = reads.groupBy(*EVENT_KEY).agg(
        collect_set("pattern").alias("patterns"), expr(width)
    )
    return events.selectExpr("*", "explode(patterns) AS pattern").selectExpr(
        *EVENT_KEY,
        "pattern",
        "width",
        f"{build_anchors_sql(f'pattern = other OR {_IS_SPARSER_SQL}')} AS guest_anchors",
        f"{build_anchors_sql(f'NOT {_IS_SPARSER_SQL}')} AS host_anchors",
    )


def _pack_edges(
    timelines: DataFrame, max_gap_sec: float, n_checkpoints: int
) -> DataFrame:
    """Build a sparse edge list with the same connected components as the full proximity graph.

    The cell width equals the maximum gap, so all runners in a cell are connected and the lowest athlete id
    can represent them. Each runner gets an edge to the representative of their own cell and of each
    neighbouring cell with a runner in range, which a semi join checks by stopping at the first match. This
    yields only a few edges per runner at any density. Most cells are empty, so occupied cells are looked up
    through grid squares that span a fixed number of cells.
    """
    max_gap_us = round(max_gap_sec * MICROS_PER_SECOND)
    axes = range(n_checkpoints)
    own_cell_cols = [f"own_{i}" for i in axes]
    cell_cols = [f"cell_{i}" for i in axes]
    grid_key = [*EVENT_KEY, "start"]
    points = (
        materialize(timelines.select(*ENTRY_KEY, clock_micros().alias("clock")))
        .selectExpr("*", "explode(sequence(0, size(clock) - 1)) AS start")
        .selectExpr(
            *grid_key,
            "athlete_id AS a",
            *(f"get(clock, start + {i}) AS at_{i}" for i in axes),
        )
        .dropna()
        .selectExpr(
            "*", *(f"floor(at_{i} / {max(max_gap_us, 1)}) AS own_{i}" for i in axes)
        )
    )
    cell_points = points.selectExpr(
        *grid_key,
        "a",
        *(f"own_{i} AS cell_{i}" for i in axes),
        *(f"at_{i} AS spot_{i}" for i in axes),
    )
    occupied_cells = _assign_grid_squares(
        cell_points.groupBy(*cell_cols, *grid_key).agg(F.min("a").alias("b")),
        "start",
        cell_cols,
        CELLS_PER_SQUARE_SIDE,
    )

    # Edges are undirected, so for each pair of cells only the earlier one needs to probe the other.
    adjacency_conditions = [
        f"array({', '.join(own_cell_cols)}) <= array({', '.join(cell_cols)})",
        *(f"abs(own_{i} - cell_{i}) <= 1" for i in axes),
    ]
    probes = (
        _assign_grid_squares(
            points, "start", own_cell_cols, CELLS_PER_SQUARE_SIDE, margin=1
        )
        .join(occupied_cells.hint("merge"), ["square", *grid_key])
        .filter(" AND ".join(["a <> b", *adjacency_conditions]))
    )
    proximity_conditions = [
        *(f"probe.{c} = spot.{c}" for c in (*cell_cols, *grid_key)),
        *(f"abs(at_{i} - spot_{i}) <= {max_gap_us}" for i in axes),
    ]
    distinct_points = cell_points.drop("a").distinct().hint("merge").alias("spot")
    edges = probes.alias("probe").join(
        distinct_points, expr(" AND ".join(proximity_conditions)), "left_semi"
    )
    return edges.selectExpr(
        *EVENT_KEY, "least(a, b) AS a", "greatest(a, b) AS b"
    ).distinct()
