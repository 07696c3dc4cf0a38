"""Enrich entries with athlete demographics: age and gender."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from splitline.functions.text import normalize_gender
from splitline.functions.times import age_decade, age_in_years, parse_date
from splitline.operators.current import current_athletes
from splitline.operators.joins import Lookup, balanced_join, salted_join


def race_dates(passings: DataFrame) -> DataFrame:
    """Return each race's earliest clock time as `race_date`, including superseded and unmatched readings."""
    return passings.groupBy("race_id").agg(F.min("raw_time").alias("race_date"))


def attach_race_date(df: DataFrame, passings: DataFrame) -> DataFrame:
    """Add `race_date`, which is null for races with no readings."""
    return salted_join(df, race_dates(passings), ["race_id"], "left")


def attach_birthdate(df: DataFrame, athletes: DataFrame, *columns: str) -> DataFrame:
    """Add the athlete's current `birthdate` as a date, plus any other athlete `columns`. Unknown values are null."""
    people = current_athletes(athletes, "birthdate", *columns).withColumn(
        "birthdate", parse_date(col("birthdate"))
    )
    return Lookup(people, ["athlete_id"], large=balanced_join).onto(df, "left")


def attach_age(
    df: DataFrame, passings: DataFrame, athletes: DataFrame, *columns: str
) -> DataFrame:
    """Add `race_date`, `birthdate` and `age_at_race` in fractional years."""
    with_dates = attach_birthdate(attach_race_date(df, passings), athletes, *columns)
    return with_dates.withColumn(
        "age_at_race", age_in_years(col("race_date"), col("birthdate"))
    )


def attach_age_and_gender(
    df: DataFrame, passings: DataFrame, athletes: DataFrame
) -> DataFrame:
    """Add the `attach_age` columns and the non-null grouping columns `gender` and `age_decade`."""
    return attach_age(df, passings, athletes, "gender").withColumns(
        {
            "gender": normalize_gender("gender"),
            "age_decade": age_decade(col("age_at_race")),
        }
    )


def unreadable_birthdates(athletes: DataFrame) -> DataFrame:
    """Return athletes whose current birthdate is non-null but cannot be parsed as a date."""
    birthdate = col("birthdate")
    return current_athletes(athletes, "birthdate").filter(
        birthdate.isNotNull() & parse_date(birthdate).isNull()
    )
