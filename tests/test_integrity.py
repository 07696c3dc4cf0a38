from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import spark_partition_id

from splitline.operators import proximity
from splitline.operators.components import connected_components
from splitline.plans import integrity
from splitline.plans.inputs import read_timelines
from splitline.specs import spec_sql
from tests.builders import (
    HALF_MARATHON_COURSE,
    create_dataframe,
    build_race_tables,
    write_tables,
)
from tests.support import assert_matches_sql, to_sorted_rows, run_sql


def test_chips_must_be_within_a_second_at_all_of_four_shared_checkpoints(
    spark, tmp_path
):
    runners = {
        "carrier": [0, 1000, 2000, 3000, 4000, 4300],
        "just within": [1, 1001, None, 3001, None, 4301],
        "once too far": [-1, 999, 1999, 2999, 3998.999, 4299],
        "too few shared": [None, 1000, 2000, None, 4000, None],
    }
    pairs = integrity.carried_chip_pairs(
        spark, write_tables(tmp_path, **build_race_tables(runners))
    )
    assert to_sorted_rows(pairs) == [("r", "half", "carrier", "just within", 4, 1.0)]


def test_a_pack_is_a_chain_of_links_over_three_checkpoints_in_a_row(spark, tmp_path):
    runners = {
        "front": [0, 1000, 2000, 3500, 4500, 4800],
        "middle": [3, 1003, 2003, 3000, 4000, 4300],
        "back": [50, 1100, 2100, 3003, 4003, 4303],
        "not in a row": [0, 1000, None, 3500, 4500, 4900],
    }
    packs = integrity.running_packs(
        spark, write_tables(tmp_path, **build_race_tables(runners))
    )
    assert to_sorted_rows(packs, "athlete_id", "pack_id", "pack_size") == [
        (name, "back", 3) for name in ("back", "front", "middle")
    ]


@pytest.mark.parametrize(
    ("job", "spread_sec"),
    [(integrity.carried_chip_pairs, 4), (integrity.running_packs, 70)],
)
def test_a_dense_field_gives_what_comparing_all_pairs_gives(
    spark, tmp_path, job, spread_sec
):
    rng = random.Random(7)

    def times():
        return [
            None if rng.random() < 0.15 else m / 4 + rng.randint(0, 4 * spread_sec) / 4
            for m in HALF_MARATHON_COURSE.values()
        ]

    bunch = times()
    data = write_tables(
        tmp_path,
        **build_race_tables(
            {f"a{i}": bunch if i % 8 == 0 else times() for i in range(400)}
        ),
    )
    found = job(spark, data).toArrow()
    assert found.num_rows > 100
    assert_matches_sql(found, spec_sql(job.__name__), data)


def test_components_of_a_long_chain_and_a_star(spark):
    session = spark.newSession()
    session.conf.set("spark.splitline.groupRowLimit", "60")
    names = [f"n{i}" for i in random.Random(1).sample(range(300), 300)]
    edges = [("large", a, b) for a, b in zip(names, names[1:])] + [
        ("large", "hub", f"spoke{i}") for i in range(100)
    ]
    edges += [("large", "x", "y"), ("small", names[0], "x"), ("small", "y", "z")]
    labelled = connected_components(
        create_dataframe(session, "event string, a string, b string", edges), ["event"]
    )
    members = {}
    for event, node, component in labelled.collect():
        members.setdefault((event, component), set()).add(node)
    star = {"hub", *(f"spoke{i}" for i in range(100))}
    expected = [
        ("large", set(names)),
        ("large", star),
        ("large", {"x", "y"}),
        ("small", {names[0], "x"}),
        ("small", {"y", "z"}),
    ]
    assert sorted((e, sorted(m)) for (e, _), m in members.items()) == sorted(
        (e, sorted(m)) for e, m in expected
    )


def test_suspects_are_ranked_by_the_weight_of_their_signs(spark, tmp_path):
    runners = {
        f"honest{i}": [10 * i + km * (280 + 9 * i) for km in (0, 5, 10, 15, 20, 21)]
        for i in range(5)
    }
    runners["cutter"] = [200, 1700, None, 2500, 4000, 4300]
    runners["mule"] = runners["passenger"] = [300, 1800, 3300, 4800, 6300, 6600]
    runners["cyclist"] = [400, 1900, 2400, 3900, 5400, 5700]
    runners["unread"] = [500, 2000, None, 5000, 6500, 6800]
    ranking = integrity.cheating_suspect_ranking(
        spark, write_tables(tmp_path, **build_race_tables(runners))
    )
    assert to_sorted_rows(ranking, "suspect_rank", "athlete_id", "reasons") == [
        (1, "cutter", "short_cut,skipped_checkpoint"),
        (2, "mule", "carried_chip"),
        (2, "passenger", "carried_chip"),
        (4, "cyclist", "fast_leg"),
        (5, "unread", "skipped_checkpoint"),
        *((6, f"honest{i}", "") for i in range(5)),
    ]


def test_a_field_with_identical_times_is_ranked_without_its_pairs(spark, tmp_path):
    runners = {f"a{i}": [0, 1500, 3000, 4500, 6000, 6330] for i in range(20_000)}
    runners |= {
        "close": [1, 1501, 3001, 4501, 6001, 6331],
        "apart": [0, 1500, 3000, 4500, 6000, 6333],
    }
    ranked = integrity.cheating_suspect_ranking(
        spark, write_tables(tmp_path, **build_race_tables(runners))
    )
    assert to_sorted_rows(ranked.groupBy("suspect_rank", "reasons").count()) == [
        (1, "carried_chip", 20_001),
        (20_002, "", 1),
    ]


def test_the_pairs_of_a_crowded_square_come_from_several_tasks(spark, tmp_path):
    data = write_tables(
        tmp_path,
        **build_race_tables(
            {f"a{i}": [0, 1500, 3000, 4500, 6000, 6330] for i in range(800)}
        ),
    )
    pairs = integrity.carried_chip_pairs(spark, data)
    per_task = [n for _, n in pairs.groupBy(spark_partition_id()).count().collect()]
    assert sum(per_task) == 800 * 799 // 2 and max(per_task) < 0.7 * sum(per_task)


def test_only_runners_with_company_have_their_clock_times_compared(
    spark, tmp_path, monkeypatch
):
    runners = {
        f"a{i}": [100 * i + m / 4 for m in HALF_MARATHON_COURSE.values()]
        for i in range(100)
    }
    runners["passenger"] = [seconds + 0.5 for seconds in runners["a7"]]
    n_compared, meet = [], proximity._meet

    def counted_meet(seekers, *arguments):
        n_compared.append(seekers.count())
        return meet(seekers, *arguments)

    monkeypatch.setattr(proximity, "_meet", counted_meet)
    timelines, _ = read_timelines(
        spark, write_tables(tmp_path, **build_race_tables(runners)), ["raw_time"]
    )
    assert to_sorted_rows(
        proximity.find_accompanied_entries(timelines), "athlete_id"
    ) == [("a7",), ("passenger",)]
    assert n_compared == [2, 2]


def test_the_accompanied_entries_of_a_dense_field_are_those_in_any_of_all_pairs(
    spark, tmp_path
):
    rng = random.Random(8)

    def times():
        return [
            None if rng.random() < 0.2 else m / 4 + rng.randint(0, 32) / 4
            for m in HALF_MARATHON_COURSE.values()
        ]

    data = write_tables(
        tmp_path, **build_race_tables({f"a{i}": times() for i in range(400)})
    )
    pairs = to_sorted_rows(
        run_sql(spec_sql("carried_chip_pairs"), data), "athlete_a", "athlete_b"
    )
    expected = sorted({(athlete,) for pair in pairs for athlete in pair})
    timelines, _ = read_timelines(spark, data, ["raw_time"])
    assert 50 < len(expected) < 350
    assert (
        to_sorted_rows(proximity.find_accompanied_entries(timelines), "athlete_id")
        == expected
    )
