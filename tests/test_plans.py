"""Plan shape, partition independence and empty inputs."""

import collections

import pytest

from rallypoint import jobs
from rallypoint.schemas import FEED_DOCUMENTS, FETCH_ATTEMPTS, TABLES
from rallypoint.sources.tables import read_table

ANALYSES = ["competitions_with_category", "competition_count_by_category", "competitions_of_type",
            "competitions_in_category", "competition_hierarchy", "type_distribution_by_category",
            "top_level_competitions", "venues_with_complex", "venue_count_by_complex", "venues_in_country",
            "venue_timezones", "complexes_with_multiple_venues", "venue_count_by_country", "venues_in_complex",
            "venue_directory", "venues_by_country", "competitors_with_rank", "top_ranked", "stable_rank",
            "country_points", "competitor_count_by_country", "top_ranked_summary", "country_analysis",
            "competitor_latest_ranking", "competitor_points_trend", "weekly_top_n", "rankings_by_week_summary",
            "duplicate_ranking_rows", "dashboard_overview", "stored_reference_orphans", "namesake_report",
            "approx_distinct_competitors_by_week", "approx_points_quantiles_by_week",
            "approx_ranked_competitors_total", "fetch_outcomes", "late_documents", "normalize_rankings",
            "check_required_columns"]
FOLDED = ["competitor_name_search", "venues_in_country_folded", "country_analysis_folded"]


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ANALYSES)
def test_no_python_and_no_cartesian(spark, data_root, name):
    p = plan(getattr(jobs, name)(spark, f"{data_root}/sf0.01"))
    assert "EvalPython" not in p and "PythonUDF" not in p
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p


def test_python_only_for_folding(spark, data_root):
    for name in FOLDED:
        p = plan(getattr(jobs, name)(spark, f"{data_root}/sf0.01"))
        assert "ArrowEvalPython" in p and "BatchEvalPython" not in p


def test_weekly_top_n_limits_before_shuffle(spark, data_root):
    p = plan(jobs.weekly_top_n(spark, f"{data_root}/sf0.01"))
    assert "WindowGroupLimit" in p


def test_aggregations_combine_map_side(spark, data_root):
    for name in ["country_analysis", "competitor_latest_ranking", "rankings_by_week_summary"]:
        assert "partial_" in plan(getattr(jobs, name)(spark, f"{data_root}/sf0.01"))


def test_scans_are_pruned_and_filtered(spark, data_root):
    p = plan(jobs.top_ranked(spark, f"{data_root}/sf0.01"))
    assert "LessThanOrEqual(rank_pos,5)" in p
    assert "ReadSchema: struct<rank_id:bigint,rank_pos:int,points:int,competitor_id:string>" in p


@pytest.fixture(scope="module")
def empty_location(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("empty"))
    for name, spec in TABLES.items():
        spark.createDataFrame([], spec.schema).write.parquet(f"{path}/{name}.parquet")
    spark.createDataFrame([], FEED_DOCUMENTS).write.parquet(f"{path}/feed_documents.parquet")
    spark.createDataFrame([], FETCH_ATTEMPTS).write.parquet(f"{path}/fetch_attempts.parquet")
    return path


@pytest.mark.parametrize("name", ANALYSES + FOLDED + ["leaderboard", "latest_top_points",
                                                     "competition_tree_paths", "competition_descendant_counts"])
def test_empty_tables(spark, empty_location, name):
    rows = getattr(jobs, name)(spark, empty_location).collect()
    if name == "dashboard_overview":
        assert [tuple(r) for r in rows] == [(0, 0, None)]
    elif name == "approx_ranked_competitors_total":
        assert [r.competitors_estimate for r in rows] == [0.0]
    else:
        assert rows == []
