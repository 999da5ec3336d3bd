"""People profiles: friend totals per age."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.sources.delimited import read_delimited
from panelkit.sources.schemas import FRIEND_RECORDS
from panelkit.sources.tables import read_table


def distinct_profiles(profiles: DataFrame) -> DataFrame:
    """One row per person (a repeated row is the same person listed twice)."""
    return profiles.dropDuplicates(["person_id"])


def friend_totals(people: DataFrame) -> DataFrame:
    """Per non-null age of distinct people: total friends, people with a known
    count, and their mean (a true division; null without known counts)."""
    people = distinct_profiles(people).where(F.col("age").isNotNull())
    totals = people.groupBy("age").agg(
        F.sum("num_friends").alias("total_friends"),
        F.count("num_friends").alias("people"),
    )
    return totals.withColumn(
        "mean_friends", F.try_divide(F.col("total_friends").cast("double"), F.col("people").cast("double")))


def friends_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per age: total friends, people with a known count, and their mean."""
    return friend_totals(read_table(spark, data_dir, "profiles"))


def friends_by_age_from_file(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """The same totals over headerless ``id,name,age,num_friends`` text files."""
    return friend_totals(read_delimited(spark, path, FRIEND_RECORDS, sep=sep))
