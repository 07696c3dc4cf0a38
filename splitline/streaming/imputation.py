"""Streaming imputation of missing leg times from historical results on the same course."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, lit, size

from splitline.functions.times import parse_instant
from splitline.model import ENTRY_KEY, PASSING_KEY
from splitline.operators.cohort import join_entries
from splitline.operators.course import leg_seconds, timed_positions
from splitline.operators.current import distinct_entries
from splitline.operators.joins import Lookup
from splitline.operators.knn import DEFAULT_K, DISTANCE, donor_mean, missing_positions
from splitline.operators.scaling import fit_pool_scaling, z_scores
from splitline.operators.tiles import DonorIndex
from splitline.sources.keyed_table import KeyedTable
from splitline.sources.schemas import string_columns_ddl
from splitline.sources.tables import read_tables
from splitline.streaming.live import LiveJob
from splitline.workspace import materialize

LIVE_FROM = "2025-01-01T00:00:00.000Z"


class LiveImputation(LiveJob):
    """Impute missing times for legs a runner has passed, updating or retracting estimates as readings arrive.

    Readings received before `live_from` are historical. Complete historical entries are the KNN donors and
    are indexed once when the job starts. The state per live entry is its current time at each checkpoint.
    """

    name = "imputation"

    def __init__(self, *args, live_from: str = LIVE_FROM, **kwargs):
        super().__init__(*args, **kwargs)
        self._is_live = col("received_at") >= parse_instant(lit(live_from), strict=True)

    @cached_property
    def history(self) -> tuple[Lookup, DonorIndex]:
        """The per-course scaling parameters and donor index, built from historical readings."""
        entries_df, passings_df = read_tables(
            self.spark, self.data_dir, "entries", "passings"
        )
        timelines_df = self.courses.timelines(
            entries_df, passings_df.filter(~self._is_live)
        )
        legs_df = timelines_df.select(*ENTRY_KEY, leg_seconds().alias("seconds"))
        donors_df = materialize(
            legs_df.filter(
                "size(seconds) > 0 AND forall(seconds, value -> value IS NOT NULL)"
            )
        )
        scaling_lookup = Lookup(
            fit_pool_scaling(donors_df, ["event_id"], self.courses.max_legs),
            ["event_id"],
        )
        scaled_df = scaling_lookup.onto(donors_df).select(
            *ENTRY_KEY, "seconds", z_scores().alias("z")
        )
        return scaling_lookup, DonorIndex(
            scaled_df, ["event_id"], DEFAULT_K, rescale=False
        )

    @property
    def estimates(self) -> KeyedTable:
        return self.table(
            "estimates",
            f"{string_columns_ddl(PASSING_KEY)}, n_donors int, imputed_sec double",
            ENTRY_KEY,
        )

    def changes(self) -> DataFrame:
        return self.courses.current_readings(
            self.stream("passings").filter(self._is_live)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        scaling_lookup, donor_index = self.history
        matched_df = join_entries(
            batch_df, distinct_entries(self.entries_for(batch_df))
        )
        runners_df = self.courses.lay_out(matched_df, "net_time_ms").select(
            *ENTRY_KEY,
            leg_seconds().alias("seconds"),
            array_max(timed_positions()).alias("reached"),
        )
        legs_to_impute = F.filter(missing_positions(), lambda leg: leg < col("reached"))
        receivers_df = scaling_lookup.onto(
            runners_df.filter("array_max(seconds) IS NOT NULL"), "left"
        )
        neighbors_df = donor_index.search(
            receivers_df.withColumns({"z": z_scores(), "wanted": legs_to_impute}),
            ENTRY_KEY,
        )
        estimates_df = self.courses.name_legs(neighbors_df).withColumns(
            {"n_donors": size("donors"), "imputed_sec": donor_mean("donors", DISTANCE)}
        )
        self.estimates.commit(batch_id, estimates_df, replacing=batch_df)

    def result(self) -> DataFrame:
        return self.estimates.read()


def stream_live_imputation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    live_from: str = LIVE_FROM,
) -> DataFrame:
    """Impute missing leg times during a race from the five nearest neighbors in the course's history."""
    return LiveImputation(spark, data_dir, out_dir, live_from=live_from).catch_up()
