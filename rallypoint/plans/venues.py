"""Venue and complex analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VENUE_COLUMNS = ["venue_id", "venue_name", "city_name", "country_name", "country_code",
                 "timezone", "complex_id"]


def venues_with_complex(venues: DataFrame, complexes: DataFrame) -> DataFrame:
    """Every venue with its complex name; venues without a known complex keep a null name."""
    return venues.join(complexes, "complex_id", "left").select(
        "venue_id", "venue_name", "city_name", "country_name", "complex_name")


def venue_count_by_complex(venues: DataFrame, complexes: DataFrame) -> DataFrame:
    """Venues per complex name, with a null group for venues without a known complex."""
    named = venues.select("complex_id").join(
        complexes.select("complex_id", "complex_name"), "complex_id", "left")
    return named.groupBy("complex_name").agg(F.count(F.lit(1)).alias("venue_count"))


def venues_in_country(venues: DataFrame, name: str = "Chile", code: str = "CHL") -> DataFrame:
    """Venues whose country name or country code matches exactly."""
    return venues.filter((F.col("country_name") == F.lit(name)) | (F.col("country_code") == F.lit(code))
                         ).select(VENUE_COLUMNS)


def venue_timezones(venues: DataFrame) -> DataFrame:
    return venues.select("venue_id", "venue_name", "city_name", "country_name", "timezone")


def complexes_with_multiple_venues(venues: DataFrame, complexes: DataFrame,
                                   more_than: int = 1) -> DataFrame:
    """Complex names (namesakes merged) with more than ``more_than`` venues."""
    paired = complexes.select("complex_id", "complex_name").join(
        venues.select("complex_id", "venue_id"), "complex_id", "inner")
    return (paired.groupBy("complex_name").agg(F.count("venue_id").alias("venues_count"))
            .filter(F.col("venues_count") > F.lit(more_than)))


def venue_count_by_country(venues: DataFrame) -> DataFrame:
    """Venues per exact country name, largest first."""
    return (venues.groupBy("country_name").agg(F.count(F.lit(1)).alias("venues_in_country"))
            .orderBy(F.desc("venues_in_country"), "country_name"))


def venues_in_complex(venues: DataFrame, complexes: DataFrame, name: str = "Nacional") -> DataFrame:
    """Venues of every complex named exactly ``name``; each venue once."""
    wanted = complexes.filter(F.col("complex_name") == F.lit(name)).select("complex_id")
    return venues.join(wanted, "complex_id", "left_semi").select(VENUE_COLUMNS)


def venue_directory(venues: DataFrame, complexes: DataFrame) -> DataFrame:
    """The dashboard's venue table: the venue listing with the timezone last."""
    return venues.join(complexes, "complex_id", "left").select(
        "venue_id", "venue_name", "city_name", "country_name", "complex_name", "timezone")


def venues_by_country(venues: DataFrame) -> DataFrame:
    """The dashboard's chart data: venues per exact country name, unsorted."""
    return venues.groupBy("country_name").agg(F.count(F.lit(1)).alias("venues"))
