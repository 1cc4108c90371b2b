"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

The folder holds ``{table}.parquet`` for the six stored tables plus the raw
``feed_documents`` and ``fetch_attempts``. Jobs that write take a fresh folder under
the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rallypoint.operators import integrity
from rallypoint.plans import competitions as comp
from rallypoint.plans import dashboard, folded
from rallypoint.plans import rankings as rk
from rallypoint.plans import venues as ven
from rallypoint.session import configure, new_run_dir
from rallypoint.sources.documents import decoded_documents
from rallypoint.sources.tables import Load, copy_tables, read_table, read_tables


def _t(spark: SparkSession, location: str, *names: str) -> list[DataFrame]:
    configure(spark)
    return [read_table(spark, location, n) for n in names]


# competitions

def competitions_with_category(spark, location):
    return comp.competitions_with_category(*_t(spark, location, "competitions", "categories"))


def competition_count_by_category(spark, location):
    return comp.competition_count_by_category(*_t(spark, location, "competitions", "categories"))


def competitions_of_type(spark, location, type_value="doubles"):
    return comp.competitions_of_type(*_t(spark, location, "competitions"), type_value)


def competitions_in_category(spark, location, name="ITF Men"):
    return comp.competitions_in_category(*_t(spark, location, "competitions", "categories"), name)


def competition_hierarchy(spark, location):
    return comp.competition_hierarchy(*_t(spark, location, "competitions"))


def type_distribution_by_category(spark, location):
    return comp.type_distribution_by_category(*_t(spark, location, "competitions", "categories"))


def top_level_competitions(spark, location):
    return comp.top_level_competitions(*_t(spark, location, "competitions"))


# venues

def venues_with_complex(spark, location):
    return ven.venues_with_complex(*_t(spark, location, "venues", "complexes"))


def venue_count_by_complex(spark, location):
    return ven.venue_count_by_complex(*_t(spark, location, "venues", "complexes"))


def venues_in_country(spark, location, name="Chile", code="CHL"):
    return ven.venues_in_country(*_t(spark, location, "venues"), name, code)


def venue_timezones(spark, location):
    return ven.venue_timezones(*_t(spark, location, "venues"))


def complexes_with_multiple_venues(spark, location):
    return ven.complexes_with_multiple_venues(*_t(spark, location, "venues", "complexes"))


def venue_count_by_country(spark, location):
    return ven.venue_count_by_country(*_t(spark, location, "venues"))


def venues_in_complex(spark, location, name="Nacional"):
    return ven.venues_in_complex(*_t(spark, location, "venues", "complexes"), name)


def venue_directory(spark, location):
    return ven.venue_directory(*_t(spark, location, "venues", "complexes"))


def venues_by_country(spark, location):
    return ven.venues_by_country(*_t(spark, location, "venues"))


def venues_in_country_folded(spark, location, name="Chile", code="CHL"):
    return folded.venues_in_country_folded(*_t(spark, location, "venues"), name, code)


# rankings

def competitors_with_rank(spark, location):
    return rk.competitors_with_rank(*_t(spark, location, "competitors", "competitor_rankings"))


def top_ranked(spark, location, max_rank=5):
    return rk.top_ranked(*_t(spark, location, "competitors", "competitor_rankings"), max_rank)


def stable_rank(spark, location):
    return rk.stable_rank(*_t(spark, location, "competitors", "competitor_rankings"))


def country_points(spark, location, name="Croatia", code="HRV"):
    return rk.country_points(*_t(spark, location, "competitors", "competitor_rankings"), name, code)


def competitor_count_by_country(spark, location):
    return rk.competitor_count_by_country(*_t(spark, location, "competitors"))


def latest_top_points(spark, location, n=10):
    return rk.latest_top_points(*_t(spark, location, "competitors", "competitor_rankings"), n)


def leaderboard(spark, location, n=50):
    return rk.leaderboard(*_t(spark, location, "competitors", "competitor_rankings"), n)


def top_ranked_summary(spark, location, max_rank=5):
    return rk.top_ranked_summary(*_t(spark, location, "competitors", "competitor_rankings"), max_rank)


def country_analysis(spark, location):
    return rk.country_analysis(*_t(spark, location, "competitors", "competitor_rankings"))


def country_analysis_folded(spark, location):
    return folded.country_analysis_folded(*_t(spark, location, "competitors", "competitor_rankings"))


def competitor_latest_ranking(spark, location):
    return rk.competitor_latest_ranking(*_t(spark, location, "competitors", "competitor_rankings"))


def competitor_points_trend(spark, location):
    return rk.competitor_points_trend(*_t(spark, location, "competitor_rankings"))


def weekly_top_n(spark, location, n=3):
    return rk.weekly_top_n(*_t(spark, location, "competitor_rankings"), n)


def rankings_by_week_summary(spark, location):
    return rk.rankings_by_week_summary(*_t(spark, location, "competitor_rankings"))


def duplicate_ranking_rows(spark, location):
    return rk.duplicate_ranking_rows(*_t(spark, location, "competitor_rankings"))


def competitor_name_search(spark, location, term="emil"):
    return folded.competitor_name_search(*_t(spark, location, "competitors"), term)


def dashboard_overview(spark, location):
    return dashboard.dashboard_overview(*_t(spark, location, "competitors", "competitor_rankings"))


# stored-table checks

def stored_reference_orphans(spark, location):
    configure(spark)
    return integrity.stored_reference_orphans(read_tables(spark, location))


def namesake_report(spark, location):
    configure(spark)
    return integrity.namesake_report(read_tables(spark, location))


# feed documents

def parse_feed_documents(spark, location):
    return decoded_documents(spark, location).select("document_id", "batch_id", "feed", "fetched_at", "status",
                                         "body_chars")


def feed_lists(spark, location):
    from rallypoint.operators import feeds
    return feeds.feed_lists(decoded_documents(spark, location))


def explode_category_competitions(spark, location):
    from rallypoint.operators import feeds
    return feeds.explode_category_competitions(decoded_documents(spark, location))


def explode_complex_venues(spark, location):
    from rallypoint.operators import feeds
    return feeds.explode_complex_venues(decoded_documents(spark, location))


def split_ranking_items(spark, location):
    from rallypoint.operators import feeds
    return feeds.split_ranking_items(decoded_documents(spark, location))


def normalize_categories(spark, location):
    from rallypoint.operators import feeds
    return feeds.category_rows(decoded_documents(spark, location)).select(
        "document_id", F.col("item_pos").cast("int"), "category_id", "category_name")


def normalize_competitions(spark, location):
    from rallypoint.operators import feeds
    return feeds.competition_rows(decoded_documents(spark, location)).select(
        "document_id", "branch", F.col("outer_pos").cast("int"), F.col("item_pos").cast("int"),
        "competition_id", "competition_name", "parent_id", "type", "gender", "category_id")


def normalize_complexes(spark, location):
    from rallypoint.operators import feeds
    return feeds.complex_rows(decoded_documents(spark, location)).select(
        "document_id", F.col("item_pos").cast("int"), "complex_id", "complex_name")


def normalize_venues(spark, location):
    from rallypoint.operators import feeds
    return feeds.venue_rows(decoded_documents(spark, location)).select(
        "document_id", F.col("complex_pos").cast("int"), F.col("item_pos").cast("int"), "venue_id",
        "venue_name", "city_name", "country_name", "country_code", "timezone", "complex_id")


def normalize_competitors(spark, location):
    from rallypoint.operators import feeds
    return feeds.competitor_rows(decoded_documents(spark, location)).select(
        "document_id", F.col("item_pos").cast("int"), "competitor_id", "name", "country",
        "country_code", "abbreviation")


def normalize_rankings(spark, location):
    from rallypoint.operators import feeds
    return feeds.ranking_rows(decoded_documents(spark, location)).select(
        "document_id", F.col("item_pos").cast("int"), "rank_pos", "movement", "points",
        "competitions_played", "competitor_id", "ranking_date",
        feeds.bad_columns("competitor_rankings").alias("bad_columns"))


def check_required_columns(spark, location):
    from rallypoint.operators import checks
    return checks.check_required_columns(decoded_documents(spark, location))


def conform_types_and_lengths(spark, location):
    from rallypoint.operators import checks
    return checks.conform_types_and_lengths(decoded_documents(spark, location))


def check_references(spark, location):
    from rallypoint.operators import checks, feeds
    docs = decoded_documents(spark, location)
    rows = {t: fn(docs) for t, fn in feeds.ROWS.items()}
    stored = read_tables(spark, location, ("categories", "competitions", "complexes", "competitors"))
    return checks.reference_violations(rows, stored)


def feed_key_usage(spark, location):
    from rallypoint.operators import checks
    return checks.feed_key_usage(decoded_documents(spark, location))


# merges and loads (each run writes under a fresh folder of the shared folder)

def _new_location(spark: SparkSession, location: str, label: str) -> str:
    """A copy of the tables of ``location`` that a job may load into."""
    configure(spark)
    return copy_tables(spark, location, new_run_dir(spark, label))


def latest_by_key(spark, location):
    from rallypoint.plans.loads import FeedBatch, latest_competitions
    return latest_competitions(FeedBatch(decoded_documents(spark, location)).rows("competitions"))


def upsert_by_key(spark, location):
    from rallypoint.plans.loads import FeedBatch, upsert_complexes
    load = Load(spark, _new_location(spark, location, "upsert-complexes"))
    batch = FeedBatch(decoded_documents(spark, location))
    load.write("complexes", upsert_complexes(batch.rows("complexes"), load.read("complexes")))
    load.finish()
    return read_table(spark, load.location, "complexes")


def append_rankings_with_ids(spark, location, target=None):
    """Appends to the tables of ``target`` (by default a new copy of those of ``location``); returns the new rows."""
    from rallypoint.plans.loads import FeedBatch, append_rankings_with_ids as append
    load = Load(spark, target or _new_location(spark, location, "append-rankings"))
    rows = append(load, FeedBatch(decoded_documents(spark, location)))
    load.finish()
    return rows


def _load(spark, location, tables):
    from rallypoint.plans.loads import FeedBatch, load_feed
    load = Load(spark, _new_location(spark, location, f"load-{tables[-1]}"))
    load_feed(load, FeedBatch(decoded_documents(spark, location)), tables=tables)
    load.finish()
    return read_table(spark, load.location, tables[-1])


def load_categories_feed(spark, location):
    return _load(spark, location, ("categories",))


def load_competitions_feed(spark, location):
    return _load(spark, location, ("categories", "competitions"))


def load_complexes_feed(spark, location):
    return _load(spark, location, ("complexes", "venues"))


def load_competitors_feed(spark, location):
    return _load(spark, location, ("competitors",))


def load_rankings_feed(spark, location):
    return _load(spark, location, ("competitors", "competitor_rankings"))


def load_all_feeds(spark, location, target=None):
    """Loads into ``target``, whose tables every analysis can read then (by default a new copy of those of ``location``)."""
    from rallypoint.plans.loads import load_all
    return load_all(spark, decoded_documents(spark, location), target or _new_location(spark, location, "load-all"))


def resume_load_after_stop(spark, location):
    """Load batch by batch, stop half-way with the next batch half written, then start
    again over all batches (the loaded ones re-sent); returns the final rankings."""
    from rallypoint.plans.loads import load_batches
    target = _new_location(spark, location, "resume")
    docs = decoded_documents(spark, location)
    batches = docs.select("batch_id").distinct().count()
    half = max(batches // 2, 1)
    load_batches(spark, docs, target, stop_after=half, leave_partial=True, batches_per_load=half)
    load_batches(spark, docs, target, batches_per_load=batches)
    return read_table(spark, target, "competitor_rankings")


# history

def _rankings_and_lists(spark, location):
    return *_t(spark, location, "competitor_rankings"), spark.read.parquet(f"{location}/ranking_list_rows.parquet")


def competitor_rank_history(spark, location):
    from rallypoint.plans import history
    return history.competitor_rank_history(*_rankings_and_lists(spark, location))


def career_records(spark, location):
    from rallypoint.plans import history
    return history.career_records(*_rankings_and_lists(spark, location))


def competitor_change_history(spark, location):
    from rallypoint.plans import history
    from rallypoint.plans.loads import FeedBatch
    return history.competitor_change_history(FeedBatch(decoded_documents(spark, location)))


def load_change_report(spark, location):
    """Loads into a copy of the tables and compares it with them; the tables stay as they are."""
    from rallypoint.plans import history
    from rallypoint.plans.loads import FeedBatch, load_feed
    names = ("categories", "competitions", "complexes", "venues", "competitors")
    load = Load(spark, _new_location(spark, location, "dry-run"))
    load_feed(load, FeedBatch(decoded_documents(spark, location)), tables=names)
    load.finish()
    return history.load_change_report(read_tables(spark, location, names), read_tables(spark, load.location, names))


def rejected_documents_report(spark, location):
    """What the loads of all feeds rejected, from the rows that they wrote about it."""
    from rallypoint.plans import history
    from rallypoint.plans.loads import FeedBatch, load_feed
    load = Load(spark, _new_location(spark, location, "rejected-documents"))
    load_feed(load, FeedBatch(decoded_documents(spark, location)))
    load.finish()
    return history.rejected_documents_report(load.written(
        "rejected_rows", "table_name string, rule string, column_name string, document_id bigint, path string, value string"))


def repair_ranking_history(spark, location, target=None):
    """Writes the repaired tables, and the rows taken out as ``quarantined_rankings``, to a new location."""
    from rallypoint.plans import history
    rankings, competitors = _t(spark, location, "competitor_rankings", "competitors")
    stay, out = history.repair_rankings(rankings, competitors)
    target = target or new_run_dir(spark, "repaired-rankings")
    copy_tables(spark, location, target, {"competitor_rankings": stay, "quarantined_rankings": out})
    return read_table(spark, target, "competitor_rankings")


# hierarchy

def competition_tree_paths(spark, location):
    from rallypoint.operators.hierarchy import competition_tree_paths as paths
    return paths(*_t(spark, location, "competitions"))


def competition_descendant_counts(spark, location):
    from rallypoint.operators.hierarchy import competition_descendant_counts as counts
    return counts(*_t(spark, location, "competitions"))


def quarantine_orphans_until_stable(spark, location):
    """Writes the clean competitions and the quarantined rows; returns the removals by round."""
    from rallypoint.operators.hierarchy import quarantine_orphans
    competitions, categories = _t(spark, location, "competitions", "categories")
    kept, removed = quarantine_orphans(competitions, categories)
    load = Load(spark, _new_location(spark, location, "quarantine"))
    load.write("competitions", kept)
    quarantined = load.write("quarantined_competitions", competitions.join(removed, "competition_id"))
    load.finish()
    return quarantined.select("competition_id", "round")


# sketches

def approx_distinct_competitors_by_week(spark, location):
    from rallypoint.operators.sketches import approx_distinct_competitors_by_week as est
    return est(*_t(spark, location, "competitor_rankings"))


def approx_points_quantiles_by_week(spark, location):
    from rallypoint.operators.sketches import approx_points_quantiles_by_week as est
    return est(*_t(spark, location, "competitor_rankings"))


def approx_ranked_competitors_total(spark, location):
    from rallypoint.operators.sketches import approx_ranked_competitors_total as est
    return est(*_t(spark, location, "competitor_rankings"))


# fetch log

def fetch_outcomes(spark, location):
    from rallypoint.sources.fetch_log import fetch_outcomes as outcomes
    configure(spark)
    return outcomes(spark.read.parquet(f"{location}/fetch_attempts.parquet"))


def late_documents(spark, location):
    from rallypoint.sources.fetch_log import late_documents as late
    configure(spark)
    return late(spark.read.parquet(f"{location}/feed_documents.parquet"))


# tables and SQL

def create_missing_tables(spark, location):
    from rallypoint.sources.tables import create_missing_tables as create
    configure(spark)
    return create(spark, location)


def run_sql_query(spark, location, sql=None, params=None):
    from rallypoint.plans.sql import TOP_RANK_COUNTRIES_SQL, run_sql
    configure(spark)
    if sql is None:
        sql, params = TOP_RANK_COUNTRIES_SQL, {"max_rank": 10}
    return run_sql(spark, location, sql, params)


# streams (run to the end of the available input, then read their result)

def _arrivals(location: str, table: str) -> str:
    """A pattern for the files of a table, be it one file or a folder, as streams read them."""
    return f"{location}/{table}.parquet*"


def stream_fetch_health(spark, location):
    from rallypoint.streaming.jobs import read_fetch_health, start_fetch_health
    configure(spark)
    checkpoint = new_run_dir(spark, "stream-fetch-health")
    start_fetch_health(spark, _arrivals(location, "fetch_attempts"), checkpoint).awaitTermination()
    return read_fetch_health(spark, checkpoint)


def stream_latest_ranking(spark, location):
    from rallypoint.streaming.jobs import read_latest_ranking, start_latest_ranking
    configure(spark)
    checkpoint = new_run_dir(spark, "stream-latest-ranking")
    competitors = read_table(spark, location, "competitors")
    start_latest_ranking(spark, _arrivals(location, "competitor_rankings"), competitors, checkpoint).awaitTermination()
    return read_latest_ranking(spark, checkpoint)


def stream_rankings_feed_load(spark, location):
    from rallypoint.streaming.jobs import start_rankings_feed_load
    target = _new_location(spark, location, "stream-rankings-load")
    start_rankings_feed_load(spark, _arrivals(location, "feed_documents"), target, new_run_dir(spark, "stream")).awaitTermination()
    return read_table(spark, target, "competitor_rankings")


def feed_violation_summary(spark, location):
    from rallypoint.operators import checks
    return checks.feed_violation_summary(decoded_documents(spark, location))
