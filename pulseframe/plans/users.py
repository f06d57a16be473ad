"""User dimension: one row per user from profiles and body measurements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.sources.tables import Tables


def user_dimension(profiles: DataFrame, body_measurements: DataFrame) -> DataFrame:
    """Profiles joined with one body row per user.

    Profile text is kept as stored. Of several distinct body rows the one with
    the greatest weight, then height, then maximum heart rate wins, nulls
    last: a struct maximum, which orders nulls below values and combines
    inside each map task.
    """
    body = (
        body_measurements.groupBy("user_id")
        .agg(F.max(F.struct("weight_kilogram", "height_meter", "max_heart_rate")).alias("_body"))
        .select("user_id", "_body.*")
    )
    profile = profiles.select("user_id", "email", "first_name", "last_name")
    return profile.join(body, "user_id", "full_outer").select(
        "user_id", "email", "first_name", "last_name", "height_meter", "weight_kilogram", "max_heart_rate"
    )


def run_user_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return user_dimension(t.profiles, t.body_measurements)
