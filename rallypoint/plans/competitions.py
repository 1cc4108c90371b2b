"""Competition analyses: categories, types and the parent-child hierarchy.

All joins are plain equi-joins with no hints: Catalyst and AQE choose broadcast or
sort-merge from runtime sizes, since any of these tables may be large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPETITION_COLUMNS = ["competition_id", "competition_name", "parent_id", "type", "gender", "category_id"]


def competitions_with_category(competitions: DataFrame, categories: DataFrame) -> DataFrame:
    """Every competition with its category name; uncategorised rows keep a null name."""
    return competitions.join(categories, "category_id", "left").select(
        "competition_id", "competition_name", "type", "gender", "category_name")


def competition_count_by_category(competitions: DataFrame, categories: DataFrame) -> DataFrame:
    """Competitions per category name; unknown or missing categories form the null group."""
    named = competitions.select("category_id").join(
        categories.select("category_id", "category_name"), "category_id", "left")
    return named.groupBy("category_name").agg(F.count(F.lit(1)).alias("competition_count"))


def competitions_of_type(competitions: DataFrame, type_value: str = "doubles") -> DataFrame:
    """Competitions whose lower-cased type equals ``type_value``."""
    return competitions.filter(F.lower("type") == F.lit(type_value)).select(COMPETITION_COLUMNS)


def competitions_in_category(competitions: DataFrame, categories: DataFrame,
                             name: str = "ITF Men") -> DataFrame:
    """Competitions of every category named exactly ``name``; each appears once."""
    wanted = categories.filter(F.col("category_name") == F.lit(name)).select("category_id")
    return competitions.join(wanted, "category_id", "left_semi").select(COMPETITION_COLUMNS)


def competition_hierarchy(competitions: DataFrame) -> DataFrame:
    """Direct (parent, child) pairs, ordered by parent name then child name."""
    child = competitions.select(
        F.col("competition_id").alias("child_id"), F.col("competition_name").alias("child_name"),
        F.col("parent_id").alias("link"))
    parent = competitions.select(
        F.col("competition_id").alias("parent_id"), F.col("competition_name").alias("parent_name"))
    return (child.join(parent, child.link == parent.parent_id, "inner")
            .select("parent_id", "parent_name", "child_id", "child_name")
            .orderBy("parent_name", "child_name", "parent_id", "child_id"))


def type_distribution_by_category(competitions: DataFrame, categories: DataFrame) -> DataFrame:
    """Competitions per (category name, type); by category (nulls first), count descending."""
    named = competitions.select("category_id", "type").join(
        categories.select("category_id", "category_name"), "category_id", "left")
    return (named.groupBy("category_name", "type").agg(F.count(F.lit(1)).alias("count_by_type"))
            .orderBy(F.asc_nulls_first("category_name"), F.desc("count_by_type"),
                     F.asc_nulls_first("type")))


def top_level_competitions(competitions: DataFrame) -> DataFrame:
    """Competitions with a null parent_id (an empty parent_id is not null)."""
    return competitions.filter(F.col("parent_id").isNull()).select(COMPETITION_COLUMNS)
