"""The dashboard's headline figures; its listings reuse the analyses of the other modules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dashboard_overview(competitors: DataFrame, rankings: DataFrame) -> DataFrame:
    """One row: competitors, distinct countries (exact text) and the highest points of any ranking."""
    max_points = rankings.select(F.max("points")).scalar()
    return competitors.agg(F.count(F.lit(1)).alias("total"),
                           F.count_distinct("country").alias("c")).select(
        "total", "c", max_points.alias("max_points"))


DASHBOARD_OVERVIEW_SQL = """
SELECT (SELECT COUNT(*) FROM competitors) AS total,
       (SELECT COUNT(DISTINCT country) FROM competitors) AS c,
       (SELECT MAX(points) FROM competitor_rankings) AS max_points
"""
