"""Approximate distinct counts and quantiles of the rankings, with bounded state.

The sketches (Theta, HyperLogLog++, Greenwald-Khanna) have a fixed size per group, so they
combine map-side and never shuffle the raw values, however large a week is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def approx_distinct_competitors_by_week(rankings: DataFrame, size: int = 14) -> DataFrame:
    """Distinct competitors per ranking date, from one Theta sketch for each date.

    A sketch keeps up to 2^``size`` hashes. So dates with fewer competitors are counted exactly, and
    the standard error of larger ones is 1 / sqrt(2^``size``): 0.8% with 14.
    """
    rows = rankings.filter(F.col("ranking_date").isNotNull() & F.col("competitor_id").isNotNull())
    return rows.groupBy("ranking_date").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("competitor_id", size)).cast("double").alias("competitors_estimate"))


def approx_points_quantiles_by_week(rankings: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Median, 90th and 99th percentile of points per date, rank error at most rows/accuracy."""
    q = F.percentile_approx("points", [0.5, 0.9, 0.99], accuracy)
    return (rankings.filter(F.col("ranking_date").isNotNull()).groupBy("ranking_date")
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
            .select("ranking_date", "rows", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99")))


def approx_ranked_competitors_total(rankings: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Distinct competitor ids over the whole ranking history, one sketch."""
    return rankings.agg(F.approx_count_distinct("competitor_id", rsd).cast("double").alias("competitors_estimate"))
