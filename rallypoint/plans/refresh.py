"""From the provider to the dashboard: fetch the feeds, load them, and write what the pages show."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rallypoint.operators.feeds import parse_documents
from rallypoint.plans import competitions, dashboard, rankings, venues
from rallypoint.plans.loads import load_all
from rallypoint.session import new_run_dir, write_documents
from rallypoint.sources.fetch import fetch_feeds, fetched_documents
from rallypoint.sources.tables import Load

#: What each page of the dashboard shows, and the tables it comes from.
PAGES = {
    "dashboard_overview": (dashboard.dashboard_overview, "competitors", "competitor_rankings"),
    "dashboard_leaderboard": (rankings.leaderboard, "competitors", "competitor_rankings"),
    "dashboard_top_ranked": (rankings.top_ranked_summary, "competitors", "competitor_rankings"),
    "dashboard_competitions": (competitions.competitions_with_category, "competitions", "categories"),
    "dashboard_categories": (competitions.competition_count_by_category, "competitions", "categories"),
    "dashboard_venues": (venues.venue_directory, "venues", "complexes"),
    "dashboard_venue_countries": (venues.venues_by_country, "venues"),
    "dashboard_countries": (rankings.country_analysis, "competitors", "competitor_rankings"),
}


def refresh_dashboard(requests: DataFrame, location: str, **fetching) -> DataFrame:
    """Fetch every request, load the responses into the tables of ``location`` and write all pages from them.

    ``fetching`` are further arguments of ``fetch_feeds``. The results of all requests, failed ones
    included, are written as ``fetch_results``, and each page as a table of its own. Responses that
    were loaded before add nothing. Returns the country page.
    """
    spark = requests.sparkSession
    fetch = Load(spark, location)
    results = fetch.write("fetch_results", fetch_feeds(requests, **fetching))
    fetch.finish()
    decoded = new_run_dir(spark, "fetched-documents")
    write_documents(parse_documents(fetched_documents(results)).drop("body"), decoded)
    load_all(spark, spark.read.parquet(decoded), location)
    pages = Load(spark, location)
    written = {name: pages.write(name, page(*map(pages.read, tables))) for name, (page, *tables) in PAGES.items()}
    pages.finish()
    return written["dashboard_countries"].orderBy("competitor_count", ascending=False)
