"""Mask known segment times so that imputations can be evaluated against the ground truth."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, conv, expr, get, size, substring, when

from splitline.functions.text import entry_sampling_hash
from splitline.model import ENTRY_KEY, EVENT_KEY, STUDY_SPLITS
from splitline.operators.groups import GroupOperations, apply_per_group
from splitline.operators.knn import nearest_donors, ensure_pool_keys
from splitline.operators.matrix import complete_cases, with_split_names, segment_columns
from splitline.operators.scaling import standardize

DEFAULT_FRACTION = 0.05
DEFAULT_SEED = 42

_CELL_METADATA_COLUMNS = ["n_rows", "true_sec", "scale_sec"]


@dataclass(frozen=True)
class Holdout:
    """A holdout that masks one cell in each of max(`min_rows`, floor(`fraction` * n)) of a pool's n complete rows.

    Rows and cells are sampled by hashing the entry with `seed`, so the selection is deterministic.
    """

    fraction: float = DEFAULT_FRACTION
    seed: int = DEFAULT_SEED
    min_rows: int = 1
    splits: Sequence[str] = STUDY_SPLITS

    def __post_init__(self) -> None:
        if not 0 <= self.fraction <= 1:
            raise ValueError(f"fraction must lie between 0 and 1, not {self.fraction}")

    def mask_cells(self, matrix: DataFrame, pools: GroupOperations) -> DataFrame:
        """Return the complete rows of `matrix`, with their count per pool `n_rows` and each row's holdout cell, if any.

        `hidden` is that cell's position and `true_sec` is its value.
        """
        return self._mask(_with_seconds(matrix, self.splits), pools)

    def hide(self, matrix: DataFrame, pools: GroupOperations) -> DataFrame:
        """Prepare rows for `nearest_donors`: standardize the full matrix, then sample and null holdout cells."""
        return self.hide_scaled(scaled_matrix(matrix, pools, self.splits), pools)

    def hide_scaled(self, scaled_df: DataFrame, pools: GroupOperations) -> DataFrame:
        """Like `hide`, but for the output of `standardize`. The number of segments may vary by pool."""
        masked = self._mask(scaled_df, pools)
        masked_arrays = {
            name: expr(f"transform({name}, (v, i) -> if(i = hidden, NULL, v))")
            for name in ("z", "seconds")
        }
        return masked.withColumns(
            {
                **masked_arrays,
                "wanted": expr("array_compact(array(hidden))"),
                "mean_sec": get("means", "hidden"),
                "scale_sec": get("scales", "hidden"),
            }
        )

    def search(
        self,
        masked: DataFrame,
        pools: GroupOperations,
        k: int,
        carry: Sequence[str] = (),
    ) -> DataFrame:
        """Return one row per cell masked by `hide`, with `split_name`, `n_rows`, `true_sec`, `scale_sec` and `donors`."""
        return with_split_names(
            nearest_donors(masked, pools, k, [*_CELL_METADATA_COLUMNS, *carry]),
            self.splits,
        )

    def per_pool(
        self,
        matrix: DataFrame,
        by: Sequence[str],
        transform: Callable[[DataFrame, GroupOperations], DataFrame],
    ) -> DataFrame:
        """Run a masking `transform` per pool. Partitions scale with the segment count, as each adds its own statistics."""
        return apply_per_group(matrix, by, transform, row_weight=len(self.splits))

    def cells(
        self, matrix: DataFrame, k: int, by: Sequence[str] = ("race_id",)
    ) -> DataFrame:
        """Mask cells and find their donors in every pool of `by`. With no keys, all of `matrix` is one pool."""
        matrix, by = ensure_pool_keys(matrix, by)
        return self.per_pool(
            matrix, by, lambda df, pools: self.search(self.hide(df, pools), pools, k)
        )

    def course_cells(self, matrix: DataFrame, k: int, max_segments: int) -> DataFrame:
        """Like `cells`, for `build_course_matrix` output up to `max_segments` wide, with one pool per race and event."""

        def mask_and_find_donors(df: DataFrame, pools: GroupOperations) -> DataFrame:
            masked = self.hide_scaled(standardize(df, pools, max_segments), pools)
            return nearest_donors(masked, pools, k, [*_CELL_METADATA_COLUMNS, "labels"])

        cells = apply_per_group(
            matrix, EVENT_KEY, mask_and_find_donors, row_weight=max_segments
        )
        return cells.withColumn("split_name", get("labels", "position"))

    def _mask(self, df: DataFrame, pools: GroupOperations) -> DataFrame:
        complete_rows = complete_cases(df).withColumn(
            "draw", entry_sampling_hash(self.seed, "row")
        )
        sample_size_expr = (
            f"greatest({self.min_rows}, floor({float(self.fraction)!r}D * n_rows))"
        )
        flagged = pools.choose(
            complete_rows, "draw", ENTRY_KEY, sample_size_expr, "is_drawn"
        )
        cell_index = conv(
            substring(entry_sampling_hash(self.seed, "col"), 1, 15), 16, 10
        ).cast("bigint") % size("seconds")
        masked = flagged.withColumn(
            "hidden", when(col("is_drawn"), cell_index.cast("int"))
        ).drop("draw", "is_drawn")
        return masked.withColumn("true_sec", get("seconds", "hidden"))


def scaled_matrix(
    matrix: DataFrame, pools: GroupOperations, splits: Sequence[str] = STUDY_SPLITS
) -> DataFrame:
    """Collect a split matrix's segment times into the array `seconds` and add the arrays from `standardize`."""
    return standardize(_with_seconds(matrix, splits), pools, len(splits))


def _with_seconds(matrix: DataFrame, splits: Sequence[str]) -> DataFrame:
    return matrix.withColumn("seconds", array(*segment_columns(splits)))
