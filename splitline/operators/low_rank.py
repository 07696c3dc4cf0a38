"""Impute missing leg times by iterative low-rank approximation of each course's matrix of log times.

The best approximation of a tall matrix can be derived from its Gram matrix, which has one row and
column per leg and is a sum over the input rows. Each iteration is therefore a single scan that shuffles
no input rows. Complete rows never change, so only incomplete rows are rescanned. The data collected to
the driver scales with the number of courses, not the number of runners.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, size

from splitline.kernels.low_rank import CourseModel, estimates, compute_gram_matrices
from splitline.model import ENTRY_KEY
from splitline.sources.schemas import string_columns_ddl
from splitline.workspace import materialize

_HAS_MISSING_SQL = "exists(seconds, value -> value IS NULL)"


def complete_low_rank(
    legs: DataFrame, max_legs: int, rank: int = 2, iterations: int = 10
) -> DataFrame:
    """Return one row per missing value in the `seconds` array: its entry, `position` and `imputed_sec`.

    A course's rows from all races form one matrix. A leg with no observed value in that matrix stays null.
    """
    legs = materialize(legs)
    log_means = array(*(expr(f"avg(ln(get(seconds, {i})))") for i in range(max_legs)))
    course_means = legs.groupBy("event_id").agg(
        F.slice(log_means, 1, F.max(size("seconds"))).alias("centres")
    )
    models = {
        row.event_id: CourseModel(np.array(row.centres, dtype=float))
        for row in course_means.collect()
    }

    complete_grams = _compute_gram_matrices(
        legs.filter(f"NOT {_HAS_MISSING_SQL}"), models
    )
    incomplete_rows = materialize(
        legs.filter(_HAS_MISSING_SQL).select(*ENTRY_KEY, "seconds")
    )
    for _ in range(iterations):
        for course, gram in _compute_gram_matrices(incomplete_rows, models).items():
            model = models[course]
            n_observed_legs = int(np.isfinite(model.centres).sum())
            _, eigenvectors = np.linalg.eigh(gram + complete_grams.get(course, 0.0))
            model.bases.append(
                eigenvectors[:, -max(1, min(rank, n_observed_legs - 1)) :]
            )

    schema = f"{string_columns_ddl(ENTRY_KEY)}, position int, imputed_sec double"
    return incomplete_rows.mapInArrow(
        lambda batches: estimates(batches, models), schema
    )


def _compute_gram_matrices(
    legs: DataFrame, models: Mapping[str, CourseModel]
) -> dict[str, np.ndarray]:
    partial = legs.select("event_id", "seconds").mapInArrow(
        lambda batches: compute_gram_matrices(batches, models),
        "event_id string, gram array<double>",
    )
    cells = (
        partial.selectExpr("event_id", "posexplode(gram) AS (cell, value)")
        .groupBy("event_id", "cell")
        .sum("value")
    )
    grams: dict[str, np.ndarray] = {}
    for course, flat_index, value in cells.collect():
        n_legs = len(models[course].centres)
        grams.setdefault(course, np.zeros((n_legs, n_legs))).flat[flat_index] = value
    return grams
