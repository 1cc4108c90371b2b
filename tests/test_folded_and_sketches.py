"""Accent/case folding and the approximate queries, against brute force in Python."""

import collections
import math
import unicodedata

import pyarrow.parquet as pq
import pytest

from rallypoint import jobs
from rallypoint.functions.text import fold_text


def fold(s):
    if s is None:
        return None
    d = unicodedata.normalize("NFD", s.rstrip(" "))
    return "".join(c for c in d if not unicodedata.combining(c)).lower()


def table(location, name):
    return pq.read_table(f"{location}/{name}.parquet").to_pylist()


def test_fold_text_rules():
    assert fold_text("Émil ") == "emil"
    assert fold_text("ÉMIL") == "emil"
    assert fold_text(" Chile") == " chile"
    # letters without a canonical decomposition keep their identity
    assert fold_text("Ødo Łuca Straße") == "ødo łuca straße"
    assert fold_text("Türkiye") == fold_text("Turkiye")


def test_competitor_name_search(spark, location):
    want = {r["competitor_id"] for r in table(location, "competitors") if "emil" in fold(r["name"])}
    got = {r.competitor_id for r in jobs.competitor_name_search(spark, location).collect()}
    assert got == want
    everyone = jobs.competitor_name_search(spark, location, term="").count()
    assert everyone == len(table(location, "competitors"))


def test_venues_in_country_folded(spark, location):
    want = {r["venue_id"] for r in table(location, "venues")
            if fold(r["country_name"]) == "chile" or fold(r["country_code"]) == "chl"}
    got = {r.venue_id for r in jobs.venues_in_country_folded(spark, location).collect()}
    assert got == want


def test_country_analysis_folded(spark, location):
    comps = {r["competitor_id"]: r["country"] for r in table(location, "competitors")}
    groups = collections.defaultdict(lambda: [0, 0, set()])
    for r in table(location, "competitor_rankings"):
        c = comps.get(r["competitor_id"])
        if r["competitor_id"] is None or c is None:
            continue
        g = groups[fold(c)]
        g[0] += 1
        g[1] += r["points"]
        g[2].add(c)
    want = {}
    for g in groups.values():
        q = (abs(g[1]) * 20000 + g[0]) // (2 * g[0])
        want[min(g[2])] = (g[0], (q if g[1] >= 0 else -q) / 10000)
    got = {r.country: (r.competitor_count, float(r.avg_points))
           for r in jobs.country_analysis_folded(spark, location).collect()}
    assert got == want


def test_approx_distinct_by_week(spark, location):
    exact = collections.defaultdict(set)
    for r in table(location, "competitor_rankings"):
        if r["ranking_date"] is not None and r["competitor_id"] is not None:
            exact[r["ranking_date"]].add(r["competitor_id"])
    got = {r.ranking_date: r.competitors_estimate
           for r in jobs.approx_distinct_competitors_by_week(spark, location).collect()}
    assert set(got) == set(exact)
    for d, ids in exact.items():
        if len(ids) <= 1000:
            assert got[d] == len(ids)
        else:
            assert abs(got[d] - len(ids)) <= 0.05 * len(ids)


def test_approx_total(spark, location):
    ids = {r["competitor_id"] for r in table(location, "competitor_rankings") if r["competitor_id"] is not None}
    got = jobs.approx_ranked_competitors_total(spark, location).first().competitors_estimate
    assert abs(got - len(ids)) <= 0.02 * len(ids)


def test_approx_quantiles(spark, location):
    by_date = collections.defaultdict(list)
    for r in table(location, "competitor_rankings"):
        if r["ranking_date"] is not None:
            by_date[r["ranking_date"]].append(r["points"])
    got = {r.ranking_date: r for r in jobs.approx_points_quantiles_by_week(spark, location).collect()}
    assert set(got) == set(by_date)
    for d, pts in by_date.items():
        pts.sort()
        n = len(pts)
        row = got[d]
        assert row.rows == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, p in enumerate(pts) if p == v]
            assert positions, "value must occur on that date"
            assert min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9


@pytest.mark.parametrize("term", ["EMIL", "émil", "  emil"])
def test_search_term_is_folded(spark, location, term):
    base = {r.competitor_id for r in jobs.competitor_name_search(spark, location).collect()}
    assert {r.competitor_id for r in jobs.competitor_name_search(spark, location, term=term).collect()} == base
