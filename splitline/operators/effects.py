"""Separate event effects from athlete effects on finish times.

A finish's log pace is modelled as the sum of an athlete effect and an event effect, fitted by ridge
regression. Given the event effects, the athlete effects have a closed form, which leaves one linear
system over the events. It is solved by conjugate gradients (Hestenes and Stiefel, 1952), with every
vector stored as a DataFrame: neither the events nor the athletes are assumed to fit on one machine.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from splitline.model import ENTRY_KEY, EVENT_KEY, ROAD_KINDS
from splitline.operators.cohort import finish_passings
from splitline.operators.joins import balanced_join, sized_join
from splitline.workspace import materialize, materialize_with_metrics, get_row_count

TOLERANCE = 1e-7
MAX_ITERATIONS = 500


@dataclass(frozen=True)
class Effects:
    """Multiplicative time factors per race and event (`events`) and per athlete (`athletes`). Above 1 means slower."""

    events: DataFrame
    athletes: DataFrame


def compute_log_paces(passings: DataFrame) -> DataFrame:
    """Compute `y`, the log of the time per metre, for each half-marathon or marathon finish."""
    finishes = finish_passings(passings, "event_std", "net_time_ms", "distance_m")
    valid_finishes = finishes.filter(col("event_std").isin(*ROAD_KINDS)).filter(
        "net_time_ms > 0 AND distance_m > 0 AND distance_m < double('inf')"
    )
    return valid_finishes.selectExpr(*ENTRY_KEY, "ln(net_time_ms / distance_m) AS y")


def fit_effects(paces: DataFrame, tolerance: float = TOLERANCE) -> Effects:
    """Fit the effects by ridge regression, iterating until every event effect's error is at most `tolerance`."""
    paces, pace_metrics = materialize_with_metrics(
        paces, mean=expr("coalesce(avg(y), 0D)")
    )
    finishes = _FinishMatrix(
        paces.withColumn("y", col("y") - pace_metrics["mean"]), get_row_count(paces)
    )

    # Solver state per event: the solution x, the residual r and the search direction p. `margin` is the row sum
    # of the system matrix, which is diagonally dominant, so the error is bounded by max(|r| / margin).
    with_athlete_means = finishes.with_athletes(
        _regularized_athlete_means(finishes.rows, "y")
    )
    state = materialize(
        with_athlete_means.groupBy(*EVENT_KEY)
        .agg(
            expr("count(*) AS n"),
            expr("1 + sum(1 / (n_finishes + 1)) AS margin"),
            expr("sum(y - mean) AS r"),
        )
        .selectExpr(
            "*", "n + 2 - margin AS diagonal", "0D AS x", "r / (n + 2 - margin) AS p"
        )
    )
    n_events = get_row_count(state)
    for _ in range(MAX_ITERATIONS):
        state, metrics = materialize_with_metrics(
            finishes.multiply(state, n_events),
            error=expr("coalesce(max(abs(r) / margin), 0D)"),
            pq=expr("sum(p * q)"),
            **{
                a + b: expr(f"sum({a} * {b} / diagonal)") for a, b in ("rr", "rq", "qq")
            },
        )
        if metrics["error"] <= tolerance:
            break
        alpha = metrics["rr"] / metrics["pq"]
        beta = max(
            0.0,
            1
            - 2 * alpha * metrics["rq"] / metrics["rr"]
            + alpha**2 * metrics["qq"] / metrics["rr"],
        )
        state = state.selectExpr(
            *EVENT_KEY,
            "n",
            "margin",
            "diagonal",
            f"x + {alpha!r}D * p AS x",
            f"r - {alpha!r}D * q AS r",
            f"(r - {alpha!r}D * q) / diagonal + {beta!r}D * p AS p",
        )
    else:
        raise RuntimeError(
            f"The effects did not converge to {tolerance} in {MAX_ITERATIONS} iterations"
        )

    athletes = _regularized_athlete_means(
        sized_join(finishes.rows, state.select(*EVENT_KEY, "x"), EVENT_KEY, n_events),
        "y - x",
    )
    return Effects(
        events=state.selectExpr(*EVENT_KEY, "n AS n_finishes", "exp(x) AS time_factor"),
        athletes=athletes.selectExpr(
            "athlete_id", "n_finishes", "exp(mean) AS time_factor"
        ),
    )


def _regularized_athlete_means(df: DataFrame, value_expr: str) -> DataFrame:
    """Compute each athlete's `mean` of `value_expr`, shrunk towards zero by the ridge penalty."""
    return df.groupBy("athlete_id").agg(
        expr("count(*) AS n_finishes"),
        expr(f"sum({value_expr}) / (count(*) + 1) AS mean"),
    )


@dataclass(frozen=True)
class _FinishMatrix:
    rows: DataFrame
    count: int

    def with_athletes(self, athletes: DataFrame) -> DataFrame:
        return sized_join(
            self.rows, athletes, ["athlete_id"], self.count, large=balanced_join
        )

    def multiply(self, state: DataFrame, n_events: int) -> DataFrame:
        """Add `q`, the product of the system matrix and `p`, without building the event-by-event matrix."""
        with_direction = sized_join(
            self.rows, state.select(*EVENT_KEY, "p"), EVENT_KEY, n_events
        )
        athlete_means = self.with_athletes(
            _regularized_athlete_means(with_direction, "p")
        ).select(*EVENT_KEY, "mean")
        # Union in the state so that it shares the shuffle that aggregates the finishes.
        state_aggs = (
            expr(f"max({column}) AS {column}")
            for column in state.columns
            if column not in EVENT_KEY
        )
        grouped = state.unionByName(athlete_means, allowMissingColumns=True).groupBy(
            *EVENT_KEY
        )
        return grouped.agg(*state_aggs, expr("max((n + 1) * p) - sum(mean) AS q"))
