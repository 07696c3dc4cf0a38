"""Compare JSON profiles with a recursive reference implementation. The edge-case documents are synthetic."""

from __future__ import annotations

import json
import random
from collections import defaultdict
from functools import reduce

import pytest

from splitline.operators.json_profile import (
    describe_profile,
    json_profile,
    render_profile,
)
from splitline.plans import profiles
from splitline.specs import spec_sql
from tests.builders import build_file_rows, create_dataframe, read_rows, write_tables
from tests.support import assert_matches_sql, to_sorted_rows, run_sql, get_sample_dir

SCALARS = [
    1,
    "1",
    True,
    "true",
    None,
    "null",
    -2.5,
    0.00025,
    123456789.5,
    10**20,
    "",
    '"',
    "é\\\n",
    "😀",
    "～",
]


def to_compact_json(value):
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"), sort_keys=True)


def reference_profile(values, cap):
    """Recursively build the nested profile of all values at one JSON path."""
    scalars = sorted(
        {
            to_compact_json(value)
            for value in values
            if not isinstance(value, (dict, list))
        }
    )
    containers = [value for value in values if isinstance(value, (dict, list))]
    if scalars:
        return (
            "*|dict_or_list"
            if containers
            else "*" if len(scalars) > cap else [json.loads(text) for text in scalars]
        )
    children = defaultdict(list)
    for container in containers:
        if isinstance(container, list):
            children["[]"] += container
        else:
            for key, value in container.items():
                children[key].append(value)
    return {
        key: reference_profile(child_values, cap)
        for key, child_values in children.items()
    }


def collect_rendered_profiles(spark, groups, cap):
    rows = [
        (name, i // 2, i, json.dumps(record))
        for name, group_records in groups.items()
        for i, record in enumerate(group_records)
    ]
    records_df = create_dataframe(
        spark, "name string, chunk int, pos int, record_json string", rows
    ).repartition(3)
    profile_df = json_profile(records_df, ["name"], ["name", "chunk"], ["pos"], cap)
    return dict(render_profile(describe_profile(profile_df, cap), ["name"]).collect())


def generate_random_record(rng, depth=0):
    def generate_value():
        kind = rng.choice(["scalar"] * (1 + depth) + ["object", "array"])
        if kind == "scalar":
            return rng.choice(SCALARS)
        if kind == "object":
            return generate_random_record(rng, depth + 1)
        return list(generate_random_record(rng, depth + 1).values())

    return {
        key: generate_value()
        for key in rng.sample(
            ["a", "A", "a b", "a/b", "~1", "", "[]", 'ñ"'], rng.randint(0, 3)
        )
    }


def test_profiles_match_hand_computed_results(spark):
    groups = {
        "types differ": [{"a": 1}, {"a": "1"}, {"a": 1}],
        "overflow": [{"a": 1}, {"a": 2}, {"a": 3}],
        "conflict": [{"a": None, "ab": 1}, {"a": {"b": 1}}],
        "sometimes empty": [{"a": []}, {"a": [1]}],
        "always empty": [{"a": [], "b": {}}],
        "array and object": [{"a": []}, {"a": {"b": 2}}],
    }
    assert collect_rendered_profiles(spark, groups, cap=2) == {
        "types differ": '{"a":["1",1]}',
        "overflow": '{"a":"*"}',
        "conflict": '{"a":"*|dict_or_list","ab":[1]}',
        "sometimes empty": '{"a":{"[]":[1]}}',
        "always empty": '{"a":{"[]":{}},"b":{}}',
        "array and object": '{"a":{"[]":{},"b":[2]}}',
    }


def test_profile_merged_from_many_chunks_matches_reference(crowded_spark):
    records = [
        {
            "at the cap": i % 7,
            "over it": i % 8,
            "list": [],
            "late": {} if i == 59 else 1,
        }
        for i in range(60)
    ]
    assert collect_rendered_profiles(crowded_spark, {"all": records}, cap=7) == {
        "all": to_compact_json(reference_profile(records, 7))
    }


def test_profiles_match_reference_on_random_and_deeply_nested_documents(spark):
    rng = random.Random(4)
    groups = {
        f"group {i}": [
            {"top": generate_random_record(rng)} for _ in range(rng.randint(1, 6))
        ]
        for i in range(150)
    }
    groups["deep"] = [
        reduce(lambda inner, level: {"n": level, "in": [inner]}, range(10), leaf)
        for leaf in (1, 2)
    ]
    assert collect_rendered_profiles(spark, groups, cap=2) == {
        name: to_compact_json(reference_profile(records, 2))
        for name, records in groups.items()
    }


@pytest.mark.parametrize("job", [profiles.json_path_profile, profiles.schema_drift])
def test_json_path_jobs_match_sql_on_random_documents(spark, tmp_path, job):
    rng = random.Random(6)
    nested_array = reduce(lambda inner, _: [inner, inner], range(9), 1)
    exports = {
        f"race {i}.athletes.json": [generate_random_record(rng) for _ in range(12)]
        + [{"d": nested_array}]
        for i in range(5)
    }
    data_dir = write_tables(tmp_path, athlete_files=build_file_rows(exports))
    assert_matches_sql(job(spark, data_dir), spec_sql(job.__name__), data_dir)


def test_exported_profiles_match_reference_on_sample_data(spark, tmp_path):
    data_dir = get_sample_dir("sf0.01")
    valid_exports = to_sorted_rows(
        run_sql(f"{spec_sql('export_files')} WHERE items IS NOT NULL", data_dir),
        "race_id",
        "kind",
    )
    records = {
        (race_id, kind): []
        for race_id, kind in valid_exports
        if (race_id, "athletes") in valid_exports
    }
    for race_id, kind, text in to_sorted_rows(
        run_sql(spec_sql("export_records"), data_dir), "race_id", "kind", "doc"
    ):
        records.get((race_id, kind), []).append(json.loads(text))
    expected = {
        group: to_compact_json(reference_profile(group_records, 50))
        for group, group_records in records.items()
    }

    result_df = profiles.structure_profile_export(spark, data_dir, str(tmp_path))
    assert {
        (race_id, kind): text for race_id, kind, text in result_df.collect()
    } == expected
    written_files = {
        path.name: path.read_text(encoding="utf-8")
        for path in (tmp_path / "profiles").iterdir()
    }
    assert written_files == {
        f"{race_id}_structure_{kind}.json": text
        for (race_id, kind), text in expected.items()
    }


def test_rerun_with_different_cap_overwrites_profiles(spark, tmp_path):
    exports = build_file_rows(
        {"r.athletes.json": [{"a": 1}, {"a": 2}], "empty.athletes.json": []}
    )
    data_dir = write_tables(
        tmp_path / "data",
        athlete_files=exports,
        issue_files=build_file_rows({"r.issues.json": [], "s.issues.json": [{}]}),
    )
    for cap, expected_profile in ((2, '{"a":[1,2]}'), (1, '{"a":"*"}')):
        profiles.structure_profile_export(
            spark, data_dir, str(tmp_path / "out"), max_values=cap
        )
        assert {
            path.name: path.read_text()
            for path in (tmp_path / "out" / "profiles").iterdir()
        } == {
            "r_structure_athletes.json": expected_profile,
            "r_structure_issues.json": "{}",
            "empty_structure_athletes.json": "{}",
        }
    assert [
        row["race_id"] for row in read_rows(tmp_path / "out", "races_without_issues")
    ] == ["empty"]


def test_approx_cardinalities_are_within_tolerance(spark):
    data_dir = get_sample_dir("sf0.01")
    select_list = "kind, path, count(value_json) AS n, count(DISTINCT value_json)"
    exact_rows = to_sorted_rows(
        run_sql(
            f"SELECT {select_list} FROM ({spec_sql('json_paths')}) GROUP BY ALL HAVING n > 0",
            data_dir,
        )
    )
    approx_rows = to_sorted_rows(profiles.approx_path_cardinality(spark, data_dir))
    assert [row[:3] for row in approx_rows] == [row[:3] for row in exact_rows]
    assert all(
        abs(approx_row[3] - exact_row[3]) <= max(2, 0.05 * exact_row[3])
        for approx_row, exact_row in zip(approx_rows, exact_rows)
    )
