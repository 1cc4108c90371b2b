"""Caller-given SQL over the six stored tables, with optional named parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rallypoint.sources.tables import read_tables, register_views

# an example query: countries whose competitors hold top-ranked rows, by rank threshold
TOP_RANK_COUNTRIES_SQL = """
SELECT comp.country, COUNT(*) AS ranking_rows, MAX(r.points) AS best_points
FROM competitors comp JOIN competitor_rankings r ON comp.competitor_id = r.competitor_id
WHERE r.rank_pos <= :max_rank
GROUP BY comp.country
"""


def run_sql(spark: SparkSession, location: str, sql: str, params: dict | None = None) -> DataFrame:
    """Expose the stored tables as views named after them and run ``sql`` (``:name`` parameters)."""
    register_views(read_tables(spark, location))
    return spark.sql(sql, args=params or None)
