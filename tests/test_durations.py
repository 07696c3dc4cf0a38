from __future__ import annotations

from datetime import timedelta

import pytest

from splitline.plans.segments import segments_from_durations
from splitline.sources.tables import SchemaError
from tests.support import to_sorted_rows

COLUMNS = """passing_id bigint, athlete_id string, race_id string, event_id string, split_name string,
    distance_m double, net_time interval day to second"""


def test_durations_preserve_sign_days_and_microseconds(spark, tmp_path):
    times = [
        ("5K", 7),
        ("5K", -61.5),
        ("Salida", 0),
        ("10K", 0.000501),
        ("Meta", 90_000),
        ("15K", None),
    ]
    durations = [
        (split_name, None if seconds is None else timedelta(seconds=seconds))
        for split_name, seconds in times
    ]
    rows = [
        (i, "a", "r", "e", split_name, None, duration)
        for i, (split_name, duration) in enumerate(durations)
    ]
    passings_df = spark.createDataFrame(rows, COLUMNS)
    assert to_sorted_rows(
        segments_from_durations(passings_df, str(tmp_path)).drop(
            "athlete_id", "race_id", "event_id"
        )
    ) == [
        ("10K", "Salida", 0.000501, 0.000501, "00:00:00.001", "00:00:00.001"),
        ("15K", "Meta", None, None, None, None),
        ("5K", None, -61.5, -61.5, "-00:01:01.500", "-00:01:01.500"),
        ("Meta", "10K", 90_000, 89_999.999499, "25:00:00.000", "24:59:59.999"),
        ("Salida", "5K", 0, 0, "00:00:00.000", "00:00:00.000"),
    ]
    negative_segments_df = spark.read.parquet(
        str(tmp_path / "negative_segments.parquet")
    )
    assert to_sorted_rows(negative_segments_df, "split_name", "net_time") == [
        ("5K", timedelta(seconds=-61.5))
    ]
    with pytest.raises(SchemaError):
        segments_from_durations(
            passings_df.withColumn("net_time", passings_df.passing_id), str(tmp_path)
        )
