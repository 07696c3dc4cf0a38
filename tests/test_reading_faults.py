from __future__ import annotations

from datetime import timedelta

from splitline.plans import integrity
from tests.builders import (
    RACE_START_TIME,
    build_finish_only_times,
    build_race_tables,
    write_tables,
)
from tests.support import to_sorted_rows


def test_clock_faults_flags_gun_time_mismatches_and_timestamps_after_arrival(
    spark, tmp_path
):
    clock_offsets = {
        "sound": 0,
        "at the limit": 5,
        "behind": -6,
        "summer time": 3600,
        "no gun": 60,
        "revised": 3600,
    }
    tables = build_race_tables(
        {
            athlete_id: build_finish_only_times(5000)
            for athlete_id in [*clock_offsets, "no clock"]
        }
    )
    for entry in tables["entries"]:
        entry["gun_time"] = None if entry["athlete_id"] == "no gun" else RACE_START_TIME
    readings = {row["athlete_id"]: row for row in tables["passings"]}
    tables["passings"] += [readings["revised"] | {"passing_id": 99}, readings["behind"]]
    for athlete_id, seconds in clock_offsets.items():
        readings[athlete_id]["raw_time"] += timedelta(seconds=seconds)
    readings["no clock"]["raw_time"] = None

    faults_df = integrity.clock_faults(spark, write_tables(tmp_path, **tables))
    assert to_sorted_rows(
        faults_df,
        "athlete_id",
        "off_gun_sec",
        "after_arrival_sec",
        "n_mat_faults",
        "n_mat_readings",
    ) == [
        ("behind", -6.0, -7.0, 3, 6),
        ("no gun", None, 59.0, 3, 6),
        ("summer time", 3600.0, 3599.0, 3, 6),
    ]


def test_suggests_checkpoint_for_unmatched_reading_only_if_unambiguous(spark, tmp_path):
    tables = build_race_tables(
        {
            "timed": build_finish_only_times(5000),
            **dict.fromkeys(
                ["untimed", "moved", "two events"], build_finish_only_times(None)
            ),
        }
    )
    tables["entries"].append(tables["entries"][-1] | {"event_id": "relay"})
    unmatched_readings = [
        ("timed", "half", "meta"),
        ("timed", "half", "Speaker"),
        ("untimed", "half", "Meta "),
        ("moved", "marathon", "Meta"),
        ("two events", "marathon", "Meta"),
        ("stranger", "half", "Meta"),
    ]
    tables["passings"] += [
        tables["passings"][0]
        | {
            "passing_id": passing_id,
            "athlete_id": athlete_id,
            "event_id": event_id,
            "split_name": split_name,
        }
        for passing_id, (athlete_id, event_id, split_name) in enumerate(
            unmatched_readings, 2
        )
    ] * 2

    actual_df = integrity.stray_readings(spark, write_tables(tmp_path, **tables))
    columns = (
        "athlete_id",
        "split_name",
        "reason",
        "likely_event_id",
        "likely_split_name",
        "fills_gap",
    )
    assert to_sorted_rows(actual_df, *columns) == [
        ("moved", "Meta", "no_entry", "half", "Meta", True),
        ("stranger", "Meta", "no_entry", None, None, False),
        ("timed", "Speaker", "off_course", "half", None, False),
        ("timed", "meta", "off_course", "half", "Meta", False),
        ("two events", "Meta", "no_entry", None, None, False),
        ("untimed", "Meta ", "off_course", "half", "Meta", True),
    ]
