"""Registry of jobs by name, used by the CLI and schedulers."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from splitline.plans import (
    audits,
    corrections,
    deliveries,
    gaps,
    holdouts,
    ingest,
    integrity,
    models,
    pacing,
    profiles,
    refresh,
    results,
    segments,
    steps,
    studies,
)
from splitline.streaming import exports, imputation, readings, timekeepers
from splitline.streaming.live import LiveJob

Job = Callable[..., DataFrame]

_DATA_MODULES = (ingest, audits, profiles, deliveries)
_STUDY_MODULES = (segments, holdouts, studies, refresh, gaps, pacing, steps)
_RACE_MODULES = (results, integrity, corrections, models)
_LIVE_MODULES = (readings, imputation, timekeepers, exports)
JOB_MODULES = _DATA_MODULES + _STUDY_MODULES + _RACE_MODULES + _LIVE_MODULES


def get_batch_jobs() -> dict[str, Job]:
    """Return the public functions in the job modules whose first parameters are `spark` and `data_dir`."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def get_streaming_jobs() -> dict[str, type[LiveJob]]:
    """Return the streaming job classes, keyed by output folder name."""
    return {
        job.name: job
        for module in _LIVE_MODULES
        for job in vars(module).values()
        if inspect.isclass(job)
        and issubclass(job, LiveJob)
        and not inspect.isabstract(job)
    }
