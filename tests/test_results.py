"""Tests for rankings, paces and ages against hand-computed values."""

from __future__ import annotations

from datetime import timedelta

import pytest

from splitline.plans import integrity, pacing, results
from tests.builders import RACE_START_TIME, build_race_tables, read_rows, write_tables
from tests.support import to_sorted_rows

SPRINT_COURSE = {"Salida": 0.0, "5K": 5000.0, "Meta": 10000.0}


def test_tied_finishers_share_rank_and_only_valid_times_are_ranked(spark, tmp_path):
    tables = build_race_tables(
        {
            athlete_id: [None, None, finish_sec]
            for athlete_id, finish_sec in zip("abcdef", (50, 100, 100, 120, 130, 0))
        },
        SPRINT_COURSE,
    )
    for entry, category in zip(tables["entries"], ["F", "F", "M", "F", None, "F"]):
        entry["category"] = category
    tables["entries"][0]["entry_status"] = "disqualified"
    tables["entries"][1]["entry_status"] = None
    tables["passings"][2]["net_time_ms"] = -1
    ranked_df = results.race_rankings(spark, write_tables(tmp_path, **tables))
    assert to_sorted_rows(
        ranked_df, "athlete_id", "overall_rank", "category_rank", "net_rank", "gap_ms"
    ) == [
        ("b", 1, 1, 1, 0),
        ("c", 1, 1, None, 0),
        ("d", 3, 2, 2, 20_000),
        ("e", 4, None, 3, 30_000),
    ]


def test_places_gained_is_relative_to_previous_reading(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        **build_race_tables(
            {"fades": [0, 10, 90], "kicks": [0, 20, 70], "unread": [0, None, 80]},
            SPRINT_COURSE,
        ),
    )
    finish_df = results.checkpoint_positions(spark, data_dir).filter(
        "split_name = 'Meta'"
    )
    expected = [("fades", 3, -2), ("kicks", 1, 1), ("unread", 2, None)]
    assert to_sorted_rows(finish_df, "athlete_id", "place", "places_gained") == expected


@pytest.mark.parametrize(
    ("fast", "slow", "flags"),
    [(0.7, 1.5, []), (0.9, 1.2, [("10K", "fast"), ("20K", "slow")])],
)
def test_pace_outliers_are_relative_to_runner_and_respect_thresholds(
    spark, tmp_path, fast, slow, flags
):
    runners = {f"usual{i}": [0, 1000, 2000, 3000, 4000, 4200] for i in range(3)}
    runners["twice as good"] = [0, 500, 1000, 1500, 2000, 2100]
    runners["uneven"] = [0, 1000, 1800, 2800, 4100, 4300]
    flagged_df = integrity.odd_pace_legs(
        spark, write_tables(tmp_path, **build_race_tables(runners)), fast, slow
    )
    assert to_sorted_rows(flagged_df, "split_name", "flag") == flags


def test_invalid_birthdate_does_not_fall_back_to_older_record(spark, tmp_path):
    athletes = [
        {
            "athlete_id": "known",
            "birthdate": "1984-03-17",
            "loaded_at": RACE_START_TIME,
        },
        {
            "athlete_id": "garbled",
            "birthdate": "1984-03-17",
            "loaded_at": RACE_START_TIME,
        },
        {
            "athlete_id": "garbled",
            "birthdate": "17/03/1984",
            "loaded_at": RACE_START_TIME + timedelta(days=1),
        },
    ]
    tables = build_race_tables(
        {athlete_id: [0, None, None] for athlete_id in ("known", "garbled", "absent")},
        SPRINT_COURSE,
    )
    data_dir = write_tables(tmp_path / "data", **tables, athletes=athletes)
    ages = dict(
        to_sorted_rows(
            pacing.age_at_race(spark, data_dir, str(tmp_path / "out")),
            "athlete_id",
            "age_at_race",
        )
    )
    assert ages == {
        "known": pytest.approx(40 + 8 / (24 * 365.25)),
        "garbled": None,
        "absent": None,
    }
    assert [
        row["birthdate"] for row in read_rows(tmp_path / "out", "unreadable_birthdates")
    ] == ["17/03/1984"]
