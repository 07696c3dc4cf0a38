"""Row-level computations for low-rank matrix completion."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from splitline.kernels.arrays import as_matrix


@dataclass
class CourseModel:
    """A course's mean log time per leg (NaN if unobserved) and the basis fitted in each iteration."""

    centres: np.ndarray
    bases: list[np.ndarray] = field(default_factory=list)

    def complete(self, seconds: np.ndarray) -> np.ndarray:
        """Return centred log times, imputing missing values with the bases fitted so far."""
        is_missing = np.isnan(seconds)
        completed = np.where(is_missing, 0.0, np.log(seconds) - self.centres)
        for basis in self.bases:
            completed = np.where(is_missing, completed @ basis @ basis.T, completed)
        return completed


def compute_gram_matrices(
    batches: Iterable[pa.RecordBatch], models: Mapping[str, CourseModel]
) -> Iterator[pa.RecordBatch]:
    """Yield the flattened Gram matrix of the completed rows for each course in `batches`."""
    gram_by_course: dict[str, np.ndarray] = {}
    for course, rows in _group_by_course(batches):
        completed = models[course].complete(as_matrix(rows["seconds"]))
        gram_by_course[course] = (
            gram_by_course.get(course, 0.0) + completed.T @ completed
        )
    for course, gram in gram_by_course.items():
        yield pa.record_batch({"event_id": [course], "gram": [gram.ravel()]})


def estimates(
    batches: Iterable[pa.RecordBatch], models: Mapping[str, CourseModel]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per missing value, with its `position`, `imputed_sec` and the source row's other columns."""
    for course, rows in _group_by_course(batches):
        seconds = as_matrix(rows["seconds"])
        row_idx, positions = np.nonzero(np.isnan(seconds))
        imputed = np.exp(models[course].complete(seconds) + models[course].centres)[
            row_idx, positions
        ]
        missing_cells = (
            rows.drop_columns("seconds")
            .take(row_idx)
            .append_column("position", pa.array(positions, pa.int32()))
        )
        yield missing_cells.append_column(
            "imputed_sec", pa.array(imputed, from_pandas=True)
        )


def _group_by_course(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        for course in pc.unique(batch["event_id"]):
            yield course.as_py(), batch.filter(pc.equal(batch["event_id"], course))
