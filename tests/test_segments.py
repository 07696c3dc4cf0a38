from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from splitline.operators import matrix
from splitline.operators.audits import audit_column_pairs
from splitline.operators.segments import (
    find_negative_segments,
    drop_start,
    order_passings,
    with_segment_times,
)
from splitline.plans import segments
from tests.builders import create_dataframe, build_race_tables, read_rows, write_tables
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    to_sorted_rows,
    get_sample_dir,
)

# Case name -> split name -> (net time, expected segment time), in seconds.
CASES = {
    "normal": {"Salida": (0, 0), "5K": (1500, 1500), "10K": (3100, 1600)},
    "late start": {"Salida": (30, 0), "5K": (1500, 1470)},
    "no start": {"5K": (1500, 1500), "10K": (3100, 1600)},
    "skipped split": {"Salida": (0, 0), "5K": (1500, 1500), "15K": (4700, 3200)},
    "null time": {"Salida": (0, 0), "5K": (None, None), "10K": (3100, 3100)},
    "null start": {"Salida": (None, 0), "5K": (1500, 1500)},
    "out of order": {"Salida": (0, 0), "5K": (3100, 1600), "10K": (1500, 1500)},
    "negative time": {"Salida": (0, 0), "5K": (-5, -5), "10K": (3100, 3100)},
    "tied times": {"5K": (1500, 1500), "10K": (1500, 0)},
}
ENTRY_SCHEMA = "athlete_id string, race_id string, event_id string"
SEGMENTS_SCHEMA = f"{ENTRY_SCHEMA}, split_name string, time_split_sec double"


@pytest.fixture
def passings(spark):
    rows = [
        (
            case,
            "r",
            "e",
            split,
            float(position),
            None if net_sec is None else net_sec * 1000,
        )
        for case, splits in CASES.items()
        for position, (split, (net_sec, _)) in enumerate(splits.items())
    ]
    return create_dataframe(
        spark,
        f"{ENTRY_SCHEMA}, split_name string, distance_m double, net_time_ms bigint",
        reversed(rows),
    )


def test_segment_times_match_hand_computed_values(passings):
    actual = {
        (row.athlete_id, row.split_name): row.time_split_sec
        for row in with_segment_times(passings).collect()
    }
    assert actual == {
        (case, split): expected
        for case, splits in CASES.items()
        for split, (_, expected) in splits.items()
    }


def test_only_negative_first_time_produces_negative_segment(passings):
    assert to_sorted_rows(
        find_negative_segments(with_segment_times(passings)), "athlete_id", "split_name"
    ) == [("negative time", "5K")]


def test_passings_are_ordered_by_time_with_nulls_last(passings):
    ordered_rows = order_passings(
        passings.filter("athlete_id IN ('null time', 'out of order')")
    ).collect()
    assert [row.split_name for row in ordered_rows] == [
        "Salida",
        "10K",
        "5K",
        "Salida",
        "10K",
        "5K",
    ]


def test_drop_start_keeps_null_split_names(spark):
    df = create_dataframe(
        spark, "split_name string", [("Salida",), ("salida",), (None,)]
    )
    assert_same_rows(to_sorted_rows(drop_start(df)), [("salida",), (None,)])


def test_pivot_and_unpivot_round_trip_split_names_with_special_characters(spark):
    splits = ["Km 12.5", "Fuente, baja", "nobody's"]
    rows = [
        ("a", "r", "e", "Km 12.5", 1.0),
        ("a", "r", "e", "Fuente, baja", 0.0),
        ("b", "r", "e", "Km 12.5", -2.0),
    ]
    wide_df = matrix.pivot_splits(
        create_dataframe(spark, SEGMENTS_SCHEMA, rows), splits
    )
    assert_same_rows(
        to_sorted_rows(wide_df, *matrix.segment_columns(splits)),
        [(-2.0, None, None), (1.0, 0.0, None)],
    )
    long_df = matrix.unpivot_splits(wide_df, splits)
    assert_same_rows(
        to_sorted_rows(
            long_df, "athlete_id", "race_id", "event_id", "split_name", "time_split_sec"
        ),
        rows,
    )


def test_pivot_rejects_duplicate_keys(spark):
    duplicates_df = create_dataframe(
        spark, SEGMENTS_SCHEMA, [("a", "r", "e", "5K", 1.0), ("a", "r", "e", "5K", 2.0)]
    )
    with pytest.raises(
        PySparkException, match="Several segments at one split for a r e"
    ):
        matrix.pivot_splits(duplicates_df).collect()


def test_segment_columns_rejects_name_collisions():
    with pytest.raises(ValueError, match="distinct column names"):
        matrix.segment_columns(["Meta", "meta"])


def test_split_speeds_with_default_and_leg_distances(spark):
    schema = ", ".join(f"{name} double" for name in matrix.segment_columns())
    wide_df = create_dataframe(
        spark,
        schema,
        [(1500.0, 1500.0, 1500.0, 1500.0, 330.0), (0.0, None, None, None, 3600.0)],
    )
    even_pace_speeds, sparse_speeds = (
        row[5:] for row in matrix.with_split_speeds(wide_df).collect()
    )
    assert even_pace_speeds == pytest.approx(
        (12, 24, 36, 48, 460.309, 192.907), abs=1e-3
    )
    assert sparse_speeds == (None, None, None, None, 42.195, None)
    leg_speeds = matrix.with_split_speeds(
        wide_df, matrix.HALF_MARATHON_LEG_KILOMETRES
    ).first()[5:10]
    assert leg_speeds == pytest.approx((12, 12, 12, 12, 11.973), abs=1e-3)


def test_audit_compares_only_rows_where_both_columns_are_non_null(spark):
    df = create_dataframe(
        spark,
        "a bigint, b bigint, c bigint",
        [(1, 1, None), (2, 4, None), (None, 9, 1)],
    )
    assert_same_rows(
        to_sorted_rows(audit_column_pairs(df, [("a", "b"), ("a", "c")])),
        [("a", "b", 2, 1, False, 1.0), ("a", "c", 0, 0, True, None)],
    )


def test_rerun_overwrites_stored_segments_and_report(spark, tmp_path):
    output_dir = tmp_path / "out"
    first_dir = write_tables(
        tmp_path / "first",
        **build_race_tables({"a": [None, -5, 3000, 4500, 6000, 6330]}),
    )
    segments.segment_times(spark, first_dir, str(output_dir))
    assert [
        row["time_split_sec"] for row in read_rows(output_dir, "negative_segments")
    ] == [-5]

    second_dir = write_tables(
        tmp_path / "second",
        **build_race_tables({"b": [0, 1500, None, None, None, None]}),
    )
    segments.segment_times(spark, second_dir, str(output_dir))
    stored_rows = [
        (row["athlete_id"], row["time_ms"], row["prev_split"])
        for row in read_rows(output_dir, "segments")
    ]
    assert_same_rows(stored_rows, [("b", 0, None), ("b", 1_500_000, "Salida")])
    assert read_rows(output_dir, "negative_segments") == []


def test_revised_readings_conflict_but_exact_duplicates_do_not(spark, tmp_path):
    tables = build_race_tables(
        {
            "copied": [0, 1500, 3000, 4500, 6000, 6330],
            "revised": [0, 1500, 3000, 4500, 6000, 6330],
        }
    )
    tables["passings"] += [
        tables["passings"][1],
        {**tables["passings"][7], "passing_id": 99, "net_time_ms": 1_400_000},
    ]
    data_dir = write_tables(tmp_path / "data", **tables)
    output_dir = tmp_path / "out"

    matrix_df = segments.split_matrix(
        spark, data_dir, str(output_dir), splits=["5K", "10K"]
    )
    assert to_sorted_rows(matrix_df, "athlete_id", "seg_5k", "seg_10k") == [
        ("copied", 1500, 1500),
        ("revised", 1400, 1600),
    ]
    assert [
        row["athlete_id"] for row in read_rows(output_dir, "conflicting_readings")
    ] == ["revised"]
    with pytest.raises(ValueError, match="different readings"):
        segments.split_matrix(spark, data_dir, str(output_dir), strict=True)


def test_race_filter_is_pushed_down_and_unused_columns_are_pruned(spark):
    plan = get_physical_plan(
        segments.mean_segment_times(
            spark, get_sample_dir("sf0.001"), race_id="only-this"
        )
    )
    assert plan.count("EqualTo(race_id,only-this)") == 2
    assert "raw_time" not in plan
    assert "Python" not in plan
