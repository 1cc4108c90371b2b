"""Analyses against SQL statements of their expected results, run by DuckDB over the same Parquet tables."""

import decimal

import duckdb
import pytest

from rallypoint import jobs
from rallypoint.plans import sql

TABLES = ["categories", "competitions", "complexes", "venues", "competitors", "competitor_rankings",
          "feed_documents", "fetch_attempts"]


def norm(v):
    if isinstance(v, decimal.Decimal):
        return str(v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


@pytest.fixture(scope="module")
def duck(location):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{location}/{t}.parquet')")
    return con


def _sorted_by(rows, key):
    return all(key(a) <= key(b) for a, b in zip(rows, rows[1:]))


def test_orders(spark, location):
    h = jobs.competition_hierarchy(spark, location).collect()
    assert _sorted_by(h, lambda r: (r.parent_name, r.child_name))
    t = jobs.type_distribution_by_category(spark, location).collect()
    assert _sorted_by(t, lambda r: (r.category_name is not None, r.category_name or "", -r.count_by_type))
    c = jobs.competitors_with_rank(spark, location).collect()
    assert _sorted_by(c, lambda r: (r.rank_pos is not None, r.rank_pos or 0))
    for name, col in [("venue_count_by_country", "venues_in_country"), ("competitor_count_by_country",
                                                                         "competitor_count"),
                      ("country_analysis", "competitor_count")]:
        rows = getattr(jobs, name)(spark, location).collect()
        assert _sorted_by(rows, lambda r: -r[col])
    top = jobs.latest_top_points(spark, location).collect()
    assert _sorted_by(top, lambda r: -r.points) and len(top) <= 10
    board = jobs.leaderboard(spark, location).collect()
    assert _sorted_by(board, lambda r: r.rank_pos) and len(board) == 50


def test_country_analysis_counts_rows_not_people(spark, location, duck):
    total = sum(r.competitor_count for r in jobs.country_analysis(spark, location).collect())
    owned = duck.execute("SELECT COUNT(*) FROM competitor_rankings r JOIN competitors c "
                         "ON r.competitor_id = c.competitor_id").fetchone()[0]
    assert total == owned


def test_counts_sum_to_table_sizes(spark, location, duck):
    n = duck.execute("SELECT COUNT(*) FROM competitions").fetchone()[0]
    assert sum(r.competition_count for r in jobs.competition_count_by_category(spark, location).collect()) == n
    v = duck.execute("SELECT COUNT(*) FROM venues").fetchone()[0]
    assert sum(r.venue_count for r in jobs.venue_count_by_complex(spark, location).collect()) == v
