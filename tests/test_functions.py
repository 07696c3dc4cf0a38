from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, parse_json

from splitline.functions import json_values, times
from splitline.functions.measures import speed_stddev
from splitline.functions.text import normalize_gender, race_id_from_path
from tests.builders import create_dataframe


def evaluate(spark, data_type, values, expression):
    df = create_dataframe(spark, f"x {data_type}", [(value,) for value in values])
    return df.select(expression).toArrow().column(0).to_pylist()


def test_parse_date_accepts_only_valid_dates_in_exact_format(spark):
    invalid = [
        "2023-02-29",
        "0000-01-01",
        "28/02/1985",
        "1985-2-28",
        " 1985-02-28",
        "1985-02-28\n",
        "1985",
        "",
        None,
    ]
    parsed = evaluate(
        spark, "string", ["2024-02-29", *invalid], times.parse_date(col("x"))
    )
    assert parsed == [date(2024, 2, 29)] + [None] * len(invalid)


def test_parse_instant_accepts_only_valid_timestamps_in_exact_format(spark):
    invalid = [
        "2024-03-17T08:00:00Z",
        "2024-03-17T24:00:00.000Z",
        "2024-02-30T08:00:00.000Z",
        "2024-03-17T08:00:60.000Z",
    ]
    parsed = evaluate(
        spark,
        "string",
        ["2024-03-17T08:00:00.250Z", *invalid],
        times.parse_instant(col("x")),
    )
    assert parsed == [datetime(2024, 3, 17, 8, 0, 0, 250_000, UTC)] + [None] * len(
        invalid
    )


def test_strict_parsing_fails_on_invalid_text_but_not_on_null(spark):
    assert evaluate(
        spark, "string", [None], times.parse_date(col("x"), strict=True)
    ) == [None]
    with pytest.raises(PySparkException, match="Not a date: soon"):
        evaluate(spark, "string", ["soon"], times.parse_date(col("x"), strict=True))


def test_durations_preserve_fractional_seconds_and_sign(spark):
    seconds = [0.0, 1500.25, -5.000001, 200_000.5, None]
    duration = times.seconds_to_duration(col("x"))
    assert evaluate(spark, "double", seconds, duration)[1] == timedelta(
        minutes=25, milliseconds=250
    )
    assert (
        evaluate(spark, "double", seconds, times.duration_to_seconds(duration))
        == seconds
    )


def test_age_counts_from_midnight_utc_in_any_session_time_zone(spark):
    auckland_session = spark.newSession()
    auckland_session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    age = times.age_in_years(col("x"), times.parse_date(lit("1984-03-17")))
    assert evaluate(
        auckland_session, "timestamp", [datetime(2024, 3, 17, tzinfo=UTC), None], age
    ) == [40.0, None]


def test_implausible_ages_have_no_decade(spark):
    ages = [0.0, 39.99, 99.9, 100.0, -0.1, None]
    assert evaluate(spark, "double", ages, times.age_decade(col("x"))) == [
        0,
        30,
        90,
        -1,
        -1,
        -1,
    ]


def test_speed_stddev_ignores_nulls_and_requires_two_values(spark):
    speeds = [[10.0, None, 12.0, 14.0], [10.0, None], []]
    assert evaluate(spark, "array<double>", speeds, speed_stddev("x")) == [
        pytest.approx(2.0),
        None,
        None,
    ]


def test_genders_are_normalised(spark):
    genders = evaluate(
        spark, "string", ["Female ", "MALE", "", "f", None], normalize_gender("x")
    )
    assert genders == ["female", "male", "unknown", "unknown", "unknown"]


def test_race_id_is_file_name_up_to_first_dot(spark):
    paths = ["/in.box/hill run_7.v00002.athletes.json", "a.issues.json"]
    assert evaluate(spark, "string", paths, race_id_from_path("x")) == [
        "hill run_7",
        "a",
    ]


JSON_VALUES = [
    '"045"',
    "45",
    "4.5",
    "true",
    "null",
    '[7,"a",null,1.5]',
    "{}",
    "3000000000",
    "12345678901234567890123",
]


@pytest.mark.parametrize(
    ("read", "expected"),
    [
        (json_values.string_at, {'"045"': "045"}),
        (
            json_values.text_at,
            {
                '"045"': "045",
                "45": "45",
                **{digits: digits for digits in JSON_VALUES[-2:]},
            },
        ),
        (json_values.bigint_at, {"45": 45, "3000000000": 3_000_000_000}),
        (json_values.int_at, {"45": 45}),
        (
            json_values.number_at,
            {number: float(number) for number in ("45", "4.5", *JSON_VALUES[-2:])},
        ),
        (json_values.boolean_at, {"true": True}),
        (json_values.texts_at, {'[7,"a",null,1.5]': ["7", "a"]}),
    ],
)
def test_json_accessors_return_null_on_type_mismatch(spark, read, expected):
    json_df = create_dataframe(
        spark,
        "text string",
        [(f'{{"k":{value}}}',) for value in JSON_VALUES] + [("{}",)],
    )
    result_df = json_df.select(parse_json("text").alias("v")).select(read("v", "$.k"))
    assert [row[0] for row in result_df.collect()] == [
        expected.get(value) for value in JSON_VALUES
    ] + [None]
