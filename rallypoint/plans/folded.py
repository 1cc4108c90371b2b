"""Analyses that compare text the way a case- and accent-insensitive database does."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallypoint.functions.numeric import exact_mean
from rallypoint.functions.text import fold, fold_text, with_folded
from rallypoint.plans.rankings import points_per_competitor
from rallypoint.plans.venues import VENUE_COLUMNS


def competitor_name_search(competitors: DataFrame, term: str = "emil") -> DataFrame:
    """Competitors whose folded name contains the folded term (leading spaces of the term dropped)."""
    needle = fold_text(term.lstrip(" "))
    return competitors.filter(F.contains(fold("name"), F.lit(needle))).select(
        "competitor_id", "name", "country", "country_code", "abbreviation")


def venues_in_country_folded(venues: DataFrame, name: str = "Chile", code: str = "CHL") -> DataFrame:
    """Venues whose country name or code equals the parameter after folding."""
    same = (fold("country_name") == fold_text(name)) | (fold("country_code") == fold_text(code))
    return venues.filter(same).select(VENUE_COLUMNS)


def country_analysis_folded(competitors: DataFrame, rankings: DataFrame) -> DataFrame:
    """country_analysis with countries grouped by folded text; the group shows its smallest spelling."""
    per_country = (points_per_competitor(rankings)
                   .join(competitors.select("competitor_id", "country"), "competitor_id")
                   .groupBy("country")
                   .agg(F.sum("ranking_rows").alias("rows"), F.sum("points_total").alias("pts")))
    grouped = (with_folded(per_country, "country", "folded")
               .groupBy("folded")
               .agg(F.min("country").alias("country"),
                    F.sum("rows").cast("bigint").alias("competitor_count"),
                    F.sum("pts").alias("points_total")))
    return (grouped.select("country", "competitor_count",
                           exact_mean("points_total", "competitor_count").alias("avg_points"))
            .orderBy(F.desc("competitor_count"), "country"))
