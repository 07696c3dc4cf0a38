"""Exact k-nearest-neighbour search for donor pools too large for a single task.

Donors are partitioned into tiles of bounded size: first by missing-value pattern, then by k-d tree splits
(Friedman, Bentley and Finkel, 1977) computed from samples. The tiles' bounding boxes form a tree with
one table per level. A coordinates-only pass over a query cell's home tile gives an upper bound on the distance
to its k-th donor. The full search covers that tile and only those others whose box is within the bound.
Larger pools have closer donors, so each query probes a smaller fraction of the tiles.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    expr,
    floor,
    inline,
    isnull,
    lit,
    row_number,
    size,
    struct,
    when,
    xxhash64,
)

from splitline.kernels.arrays import as_matrix
from splitline.kernels.neighbours import DISTANCE_DECIMALS, build_kd_tree, search_tile
from splitline.model import ENTRY_KEY
from splitline.operators.groups import top_n_per_group, group_row_limit
from splitline.operators.joins import Lookup
from splitline.workspace import (
    materialize,
    materialize_with_metrics,
    get_row_count,
    get_partitions_for_rows,
)

MAX_CUT_DEPTH = 6
SAMPLE_ROWS_PER_TILE = 64
# Each query probes several tiles, so the target tile size is well below the limit for an untiled pool.
TILES_PER_GROUP_LIMIT = 15
# A tile is split again only if it exceeds the target size by this factor.
TILE_OVERSHOOT = 6

_DONORS_TYPE = f"array<struct<{', '.join(f'{name}: string' for name in ENTRY_KEY)}, distance: double, seconds: double>>"
_ROOT_TILE = ""
_TIE_MARGIN = 2 * 10.0**-DISTANCE_DECIMALS


def search_groups(
    rows: DataFrame, keys: Sequence[str], k: int, carry: Sequence[str], rescale: bool
) -> DataFrame:
    """Find the nearest donors of each `wanted` cell within its group. The caller must bound the group size."""
    carry, id_columns = list(carry), list(ENTRY_KEY)
    types = dict(rows.dtypes)
    schema = ", ".join(
        [
            *(f"`{name}` {types[name]}" for name in carry),
            "position int",
            f"donors {_DONORS_TYPE}",
        ]
    )
    required_columns = {*keys, *carry, *id_columns, "z", "seconds", "wanted", "radius"}
    grouped = rows.select(
        *(name for name in types if name in required_columns)
    ).groupBy(*keys)
    return grouped.applyInArrow(
        lambda tile: search_tile(tile, k, id_columns, carry, rescale), schema
    )


class DonorIndex:
    """A tiled spatial index over `donors`, built once and reused across searches.

    Donors are entries with the pool's `keys` and the arrays `z` and `seconds`. See `nearest_donors` for
    `k` and `rescale`. `tile_rows` is the target tile size, derived by default from the session's group row limit.

    A query must probe both sides of any split on an axis where it is null. If `receivers` is provided, axes
    that are null in more of a pool's query cells (e.g. after a timing mat failure) are split less often.
    """

    def __init__(
        self,
        donors: DataFrame,
        keys: Sequence[str],
        k: int,
        rescale: bool = True,
        tile_rows: int | None = None,
        receivers: DataFrame | None = None,
    ):
        self._keys = list(keys)
        self._k = k
        self._rescale = rescale
        self._tile_key = [*keys, "tile"]
        self._planned_rows = max(
            tile_rows or group_row_limit(donors) // TILES_PER_GROUP_LIMIT, 2 * k
        )
        self._row_limit = self._planned_rows * TILE_OVERSHOOT
        self._levels: list[Lookup] = []

        donors = materialize(donors)
        self._n_donors = get_row_count(donors)
        donors = donors.selectExpr(*dict.fromkeys([*keys, *ENTRY_KEY, "z", "seconds"]))
        pool_stats = donors.groupBy(*keys).agg(
            count("*").alias("n"), F.max(size("z")).alias("width")
        )
        max_pool_rows, self._width = pool_stats.agg(F.max("n"), F.max("width")).first()
        if max_pool_rows is None or max_pool_rows <= self._row_limit:
            self._donors = donors.withColumn("tile", lit(_ROOT_TILE))
        else:
            self._weights = None if receivers is None else self._axis_weights(receivers)
            self._donors = self._build_tree(
                self._by_known_positions(self._thin(donors))
            )

    def search(
        self, receivers: DataFrame, carry: Sequence[str], slack: float = 0.0
    ) -> DataFrame:
        """Return one row per `wanted` cell of `receivers`, with its `carry` columns, `position` and `donors`.

        `carry` must include the pool and entry keys. With `slack`, a tile is pruned unless it could contain
        a donor 1 + `slack` times closer than those found, which bounds the approximation error by that factor.
        """
        cells = self._home_tiles(
            receivers.select(*carry, "z", explode("wanted").alias("position")), slack
        )
        if not self._levels:
            return self._visit(cells.withColumn("radius", lit(math.inf)), carry)
        radius = f"coalesce(get(donors, {self._k - 1}).distance + {_TIE_MARGIN}, double('inf')) AS radius"
        first_pass = self._visit(cells, [*carry, "z", "tile"])
        cells = materialize(
            first_pass.selectExpr(*carry, "position", "z", "tile AS home", radius)
        )

        row_key = list(dict.fromkeys([*ENTRY_KEY, *self._keys]))
        cell_key = [*row_key, "position"]
        queries = cells.select(*cell_key, "z", "home", "radius")
        home_probes = queries.withColumnRenamed("home", "tile")
        probes = materialize(
            self._tiles_within_radius(queries, slack).unionByName(home_probes)
        )
        payload = cells.select(*cell_key, struct(*carry).alias("carried"))
        results = (
            self._visit(probes, row_key)
            .filter("size(donors) > 0")
            .unionByName(payload, allowMissingColumns=True)
        )
        merged = self._merge(results, cell_key, get_row_count(probes))
        return merged.select(inline("carried"), "position", "donors")

    def _merge(
        self, results: DataFrame, cell_key: Sequence[str], n_probes: int
    ) -> DataFrame:
        """Merge each cell's probe results into its top k `donors` and a list of its `carried` structs.

        Partitions are sized by candidate count: the repeated keys compress too well for byte size to be reliable.
        """
        sort_keys = [
            f"rint(donor.distance * 1e{DISTANCE_DECIMALS})",
            *(f"donor.{name}" for name in ENTRY_KEY),
        ]
        sortable = f"transform(donors, donor -> struct({', '.join(sort_keys)}, donor AS donor)) AS candidates"
        by_cell = results.repartition(
            get_partitions_for_rows(results.sparkSession, self._k * n_probes), *cell_key
        )
        probes = by_cell.selectExpr(*cell_key, "carried", sortable)
        # Only the top k probes, ranked by best donor, can contribute. Dropping the rest keeps collect_list small.
        rank = row_number().over(
            Window.partitionBy(*cell_key).orderBy(
                array_min("candidates").asc_nulls_last()
            )
        )
        top_probes = probes.withColumn("place", rank).filter(
            f"place <= {self._k} OR carried IS NOT NULL"
        )
        top_k = f"slice(sort_array(flatten(collect_list(candidates))), 1, {self._k}).donor AS donors"
        return top_probes.groupBy(*cell_key).agg(
            collect_list("carried").alias("carried"), expr(top_k)
        )

    def _axis_weights(self, receivers: DataFrame) -> Lookup:
        """Count the query cells with a non-null coordinate, per pool and axis."""
        counts = ", ".join(
            f"sum(if(get(z, {i}) IS NULL, 0, size(wanted)))" for i in range(self._width)
        )
        queries_by_pool = receivers.filter("size(wanted) > 0").groupBy(*self._keys)
        return Lookup(
            queries_by_pool.agg(expr(f"array({counts}) AS weights")), self._keys
        )

    def _thin(self, donors: DataFrame) -> DataFrame:
        """Keep the first k donors at each point: the rest are never selected, and no split can separate them."""
        points = donors.withColumn("point", xxhash64(*self._keys, "z"))
        hot_points = Lookup(
            points.groupBy("point").count().filter(f"count > {self._k}"), ["point"]
        )
        if hot_points.is_empty:
            return donors
        top_k = top_n_per_group(
            hot_points.onto(points, "left_semi"),
            ["point", *self._keys, "z"],
            ENTRY_KEY,
            self._k,
        )
        return materialize(
            hot_points.onto(points, "left_anti").unionByName(top_k).drop("point")
        )

    def _by_known_positions(self, donors: DataFrame) -> DataFrame:
        """Assign first-level tiles: one per common missing-value pattern, with rare patterns bucketed together."""
        null_flags = ", ".join(
            f"if(get(z, {i}) IS NULL, '-', 'x')" for i in range(self._width)
        )
        donors = donors.selectExpr("*", f"concat({null_flags}) AS pattern")
        patterns = donors.groupBy(*self._keys, "pattern").count()
        is_common = col("count") >= self._planned_rows
        window = Window.partitionBy(*self._keys).orderBy("pattern")
        bucket = floor(
            F.sum(when(~is_common, col("count"))).over(window) / self._planned_rows
        )
        tile = when(is_common, col("pattern")).otherwise(bucket.cast("string"))
        tiles = Lookup(
            patterns.select(*self._keys, "pattern", tile.alias("tile")),
            [*self._keys, "pattern"],
        )
        return tiles.onto(donors).drop("pattern").withColumn("parent", lit(_ROOT_TILE))

    def _build_tree(self, pending: DataFrame) -> DataFrame:
        """Add tree levels, splitting oversized tiles until none remain. Return all donors with their leaf tile."""
        leaf_donors = []
        while True:
            boxes, metrics = materialize_with_metrics(
                self._boxes(pending), largest=F.max("n_donors")
            )
            children = boxes.groupBy(*self._keys, col("parent").alias("tile")).agg(
                expr("collect_list(box) AS boxes")
            )
            self._levels.append(
                Lookup(children, self._tile_key, row_weight="size(boxes)")
            )
            if metrics["largest"] <= self._row_limit:
                return reduce(DataFrame.unionByName, [*leaf_donors, pending]).drop(
                    "parent"
                )
            sizes = boxes.filter(f"n_donors > {self._row_limit}").select(
                *self._tile_key, "n_donors"
            )
            oversized_tiles = Lookup(sizes, self._tile_key)
            leaf_donors.append(oversized_tiles.onto(pending, "left_anti"))
            pending = materialize(self._cut(pending, oversized_tiles))

    def _boxes(self, donors: DataFrame) -> DataFrame:
        """Compute each tile's size, bounds and centre. Nulls add no distance, so axes with nulls are unbounded."""
        axes = range(self._width)
        # Flat fields, rather than nested ones, keep the generated code for bounding box checks small and fast.
        fields = [
            "tile",
            f"array({', '.join(f'count(get(z, {i}))' for i in axes)}) AS n_known",
            *(f"min(coalesce(get(z, {i}), double('-inf'))) AS low_{i}" for i in axes),
            *(f"max(coalesce(get(z, {i}), double('inf'))) AS high_{i}" for i in axes),
            *(f"avg(get(z, {i})) AS centre_{i}" for i in axes),
        ]
        box = expr(f"struct({', '.join(fields)}) AS box")
        return donors.groupBy(*self._tile_key, "parent").agg(
            count("*").alias("n_donors"), box
        )

    def _cut(self, donors: DataFrame, oversized_tiles: Lookup) -> DataFrame:
        """Split the oversized tiles and return their donors, each reassigned to a child tile."""
        depth = f"int(least(greatest(ceil(log2(n_donors / {self._planned_rows})), 1), {MAX_CUT_DEPTH}))"
        sample_hash = f"pmod(xxhash64(tile, {', '.join(ENTRY_KEY)}, {len(self._levels)}), n_donors)"
        sample = (
            oversized_tiles.onto(donors)
            .selectExpr("*", f"{depth} AS depth")
            .filter(f"{sample_hash} < shiftleft({SAMPLE_ROWS_PER_TILE}, depth)")
            .select(*self._tile_key, "depth", "z")
        )
        schema = (
            sample.drop("z")
            .selectExpr("*", "array(int(NULL)) AS axes", "array(double(NULL)) AS cuts")
            .schema
        )
        uniform_weights = array_repeat(lit(1), self._width)
        if self._weights is None:
            sample = sample.withColumn("weights", uniform_weights)
        else:
            sample = self._weights.onto(sample, "left").withColumn(
                "weights", coalesce("weights", uniform_weights)
            )

        def plan_splits(tile: pa.Table) -> pa.Table:
            points = as_matrix(tile["z"])
            weights = as_matrix(tile["weights"][:1])[0]
            axes, thresholds = build_kd_tree(
                points, tile["depth"][0].as_py(), weights[: points.shape[1]]
            )
            plan = tile[:1].drop_columns(["z", "weights"])
            plan = plan.append_column("axes", pa.array([axes], pa.list_(pa.int32())))
            return plan.append_column("cuts", pa.array([thresholds]))

        plans = Lookup(
            sample.groupBy(*self._tile_key).applyInArrow(plan_splits, schema),
            self._tile_key,
            "size(cuts) / 8",
        )
        child_offset = "if(coalesce(z[axes[node]], 0D) > cuts[node], 2, 1)"
        leaf = f"aggregate(sequence(1, depth), 0, (node, level) -> 2 * node + {child_offset})"
        reassigned = plans.onto(donors).withColumns(
            {"parent": col("tile"), "tile": expr(f"tile || '/' || {leaf}")}
        )
        return reassigned.select(*donors.columns)

    def _home_tiles(self, cells: DataFrame, slack: float) -> DataFrame:
        """Add the `tile` most likely to contain each cell's donors: the nearest leaf of the most common pattern.

        A cell can fall in many boxes, as it has a null axis and outliers widen them. The nearest centre breaks ties,
        except with `slack`: the home tile then affects the result, and centres have nondeterministic rounding error.
        """
        axes = range(self._width or 0)
        centre_sq_distance = " + ".join(
            f"coalesce(pow(get(z, {i}) - box.centre_{i}, 2), 0D)" for i in axes
        )
        cells = cells.withColumn("tile", lit(_ROOT_TILE))
        for level, children in enumerate(self._levels):
            n_known = "get(box.n_known, position)"
            distance = (
                f"coalesce({self._box_distance()}, double('inf'))" if level else "0"
            )
            tiebreaker = centre_sq_distance if level and not slack else "0"
            sort_key = f"struct({n_known} < {self._k}, {distance}, {tiebreaker}, -{n_known}, box.tile AS tile)"
            best_tile = expr(
                f"coalesce(array_min(transform(boxes, box -> {sort_key})).tile, tile)"
            )
            cells = (
                children.onto(cells, "left").withColumn("tile", best_tile).drop("boxes")
            )
        return cells

    def _tiles_within_radius(self, probes: DataFrame, slack: float) -> DataFrame:
        """Return one row per cell and leaf `tile` that could contain a donor within `radius`, excluding `home`."""
        in_radius = f"get(box.n_known, position) > 0 AND {self._box_distance()} * {1 + slack}D <= radius"
        probes = probes.withColumn("tile", lit(_ROOT_TILE))
        for children in self._levels:
            boxes = children.onto(probes, "left").withColumn(
                "box", explode_outer("boxes")
            )
            matched = boxes.filter(f"box IS NULL OR {in_radius}").withColumn(
                "tile", coalesce("box.tile", "tile")
            )
            probes = matched.select(*probes.columns)
        return probes.filter("tile <> home").drop("home")

    def _box_distance(self) -> str:
        """Build SQL for a lower bound on the distance from `z` to any donor in `box`; null if no axis is shared."""
        axes = range(self._width)
        gaps = (
            f"greatest(box.low_{i} - get(z, {i}), get(z, {i}) - box.high_{i}, 0D)"
            for i in axes
        )
        sum_of_squares = " + ".join(f"pow({gap}, 2)" for gap in gaps)
        if not self._rescale:
            return f"sqrt({sum_of_squares})"
        n_shared = " + ".join(
            f"double(get(z, {i}) IS NOT NULL AND get(box.n_known, {i}) > 0)"
            for i in axes
        )
        return f"sqrt(try_divide(size(z) * ({sum_of_squares}), {n_shared}))"

    def _visit(self, probes: DataFrame, carry: Sequence[str]) -> DataFrame:
        """Search each probe's tile. To limit skew, a hot tile's probes are salted and its donors replicated.

        Probes without a `radius` column are run only to compute one. Donor keys and seconds are then excluded
        from the shuffle, so only the distances in the returned `donors` are valid.
        """
        probes = materialize(probes)
        is_radius_pass = "radius" not in probes.columns
        donors = (
            self._donors.select(*self._tile_key, "z")
            if is_radius_pass
            else self._donors
        )
        salt_counts = probes.groupBy(*self._tile_key).agg(
            expr(f"int(ceil(count(*) / {self._row_limit})) AS n_lanes")
        )
        salt_lookup = Lookup(salt_counts, self._tile_key)
        salt = f"int(pmod(xxhash64({', '.join(ENTRY_KEY)}, position), n_lanes)) AS lane"
        salted_probes = salt_lookup.onto(probes).selectExpr(
            "*", "array(position) AS wanted", salt
        )
        replicated_donors = salt_lookup.onto(donors).selectExpr(
            "*", "explode(sequence(0, n_lanes - 1)) AS lane"
        )
        combined = salted_probes.unionByName(
            replicated_donors, allowMissingColumns=True
        )
        # Size partitions explicitly: AQE can't predict that each small probe row expands to k donors.
        n_partitions = get_partitions_for_rows(
            probes.sparkSession, self._n_donors + self._k * get_row_count(probes)
        )
        salted_key = [*self._tile_key, "lane"]
        partitioned = combined.repartition(n_partitions, *salted_key)
        if is_radius_pass:
            # The search identifies donor rows by a non-null `seconds`, so use `z` as a placeholder.
            partitioned = partitioned.withColumn(
                "seconds", when(isnull("wanted"), col("z"))
            )
        return search_groups(partitioned, salted_key, self._k, carry, self._rescale)
