"""Loads on small made-up feeds, and load properties on the stored test tables."""

import collections
import datetime as dt
import json

import pytest

from rallypoint import jobs
from rallypoint.schemas import FEED_DOCUMENTS, TABLES
from rallypoint.sources.documents import decoded_documents
from rallypoint.sources.tables import Load, copy_tables, finished_loads, read_table

# made-up feed documents with alias keys, falsy values and odd shapes
COMPETITIONS_DOC = {
    "categories": [],
    "category": [
        {"id": "cat:1", "name": "ITF Men", "competitions": [
            {"id": "c1", "name": "Old name", "type": "singles", "gender": "men", "category_id": "cat:1"},
            {"id": "c2", "name": "Nested", "type": "singles"}]},
        {"id": "cat:2", "name": "", "category_name": "Juniors"}],
    "items": [
        {"id": "c1", "name": "Open", "category": {"id": "cat:1"}},
        {"id": "", "competition_id": "c3", "competition_name": "Open Pairs", "parent_id": "c1",
         "competition_type": "Doubles", "gender_type": "women", "category_id": "cat:2"}]}
COMPLEXES_DOC = {"complexes": [
    {"id": "x1", "name": "Nacional", "venues": [
        {"id": "v1", "name": "Centre", "city": {"name": "Santiago"}, "country": {"name": "Chile", "code": "CHL"},
         "timezone": "America/Santiago", "complex": {"id": "x1"}},
        {"id": "v2", "venue_name": "Court 2", "city": None, "city_name": "Santiago", "country_name": "Chile",
         "tz": "America/Santiago", "complex_id": "x1"},
        {"id": "v3"}]},
    {"id": "x2", "complex_name": "Empty Park"}]}
RANKINGS_DOC = {"rankings": [
    {"rank": 1, "movement": -2, "points": 900, "competitions_played": 0, "competitions": 7,
     "ranking_date": "2024-01-08",
     "competitor": {"id": "p1", "name": "Example Player One", "country": {"name": "Croatia", "code": "HRV"}}},
    {"rank": 2, "points": None, "ranking_date": "", "competitor": {"id": "p2", "full_name": "Player Two"}},
    {"rank": 3, "points": 850, "ranking_date": "2024-01-01", "competitor": {}, "competitor_id": "p1"},
    {"rank": 4, "points": 999}]}
BAD_RANKINGS_DOC = {"rankings": [{"rank": 5, "points": "many", "competitor": {"id": "p3", "name": "X"}},
                                 {"movement": 1, "ranking_date": "2024-02-30"}]}


def write_location(spark, path, docs):
    for name, spec in TABLES.items():
        spark.createDataFrame([], spec.schema).write.mode("overwrite").parquet(f"{path}/{name}.parquet")
    t0 = dt.datetime(2025, 1, 1, 12, 0, 0)
    rows = [(i + 1, i + 1, batch, feed, t0 + dt.timedelta(minutes=i), body if body is None else json.dumps(body))
            for i, (batch, feed, body) in enumerate(docs)]
    spark.createDataFrame(rows, FEED_DOCUMENTS).write.mode("overwrite").parquet(f"{path}/feed_documents.parquet")
    return path


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("small"))
    return write_location(spark, path, [(1, "competitions", COMPETITIONS_DOC), (1, "complexes", COMPLEXES_DOC),
                                        (1, "doubles_rankings", RANKINGS_DOC), (2, "doubles_rankings", BAD_RANKINGS_DOC),
                                        (2, "competitions", None), (2, "complexes", {"complexes": [{}]})])


def test_competitions_feed(spark, small):
    assert sorted(tuple(r) for r in jobs.load_categories_feed(spark, small).collect()) == [
        ("cat:1", "ITF Men"), ("cat:2", "Juniors")]
    assert sorted(tuple(r) for r in jobs.load_competitions_feed(spark, small).collect()) == [
        ("c1", "Open", None, "", "", "cat:1"), ("c2", "Nested", None, "singles", "", None),
        ("c3", "Open Pairs", "c1", "Doubles", "women", "cat:2")]


def test_complexes_feed(spark, small):
    assert sorted(tuple(r) for r in jobs.load_complexes_feed(spark, small).collect()) == [
        ("v1", "Centre", "Santiago", "Chile", "CHL", "America/Santiago", "x1"),
        ("v2", "Court 2", "Santiago", "Chile", "UNK", "America/Santiago", "x1"),
        ("v3", "", "", "", "UNK", "", None)]


def test_rankings_feed(spark, small):
    competitors = sorted(tuple(r) for r in jobs.load_competitors_feed(spark, small).collect())
    # the second rankings document fails a conversion, so its competitor p3 is still loaded
    assert competitors == [("p1", "Example Player One", "Croatia", "HRV", "Example Pl"),
                           ("p2", "Player Two", "", "UNK", ""), ("p3", "X", "", "UNK", "X")]
    rows = sorted(tuple(r) for r in jobs.load_rankings_feed(spark, small).collect())
    assert rows == [(1, 1, -2, 900, 7, "p1", dt.date(2024, 1, 8)), (2, 2, 0, 0, 0, "p2", None),
                    (3, 3, 0, 850, 0, "p1", dt.date(2024, 1, 1)), (4, 4, 0, 999, 0, None, None)]


def test_unfinished_load_leaves_no_trace(spark, small, tmp_path):
    target = copy_tables(spark, small, str(tmp_path / "tables"))
    load = Load(spark, target)
    load.write("categories", spark.createDataFrame([("c", "Cup")], TABLES["categories"].schema))
    assert read_table(spark, target, "categories").count() == 0 and len(finished_loads(spark, target)) == 1
    load.finish([7])
    assert [tuple(r) for r in read_table(spark, target, "categories").collect()] == [("c", "Cup")]
    assert finished_loads(spark, target)[-1].batch_ids == [7]


def test_appending_again_adds_nothing(spark, small, tmp_path):
    target = copy_tables(spark, small, str(tmp_path / "tables"))
    first = jobs.append_rankings_with_ids(spark, small, target)
    assert [(r.rank_id, r.item_pos, r.points) for r in first.orderBy("rank_id").collect()] == [(1, 0, 900), (2, 1, 0), (3, 2, 850), (4, 3, 999)]
    assert jobs.append_rankings_with_ids(spark, small, target).count() == 0
    assert read_table(spark, target, "competitor_rankings").count() == 4


def test_inherit_parent_id_option(spark, small):
    from rallypoint.operators.feeds import competition_rows, parse_documents, venue_rows
    docs = parse_documents(spark.read.parquet(f"{small}/feed_documents.parquet"))
    plain = {r.competition_id: r.category_id for r in competition_rows(docs).collect()}
    filled = {r.competition_id: r.category_id for r in competition_rows(docs, inherit_parent_id=True).collect()
              if r.branch == "nested"}
    assert plain["c2"] is None and filled["c2"] == "cat:1"
    venues = {r.venue_id: r.complex_id for r in venue_rows(docs, inherit_parent_id=True).collect()}
    assert venues["v3"] == "x1"


def test_nested_items(spark, small):
    nested = lambda df: sorted(tuple(r) for r in df.collect())
    assert nested(jobs.explode_category_competitions(spark, small)) == [(1, 0, 0, "cat:1", "c1"), (1, 0, 1, "cat:1", "c2")]
    assert nested(jobs.explode_complex_venues(spark, small)) == [
        (2, 0, 0, "x1", "v1", "x1"), (2, 0, 1, "x1", "v2", "x1"), (2, 0, 2, "x1", "v3", None)]


def test_create_missing_tables(spark, tmp_path):
    place = str(tmp_path)
    spark.createDataFrame([("c", "Cup")], TABLES["categories"].schema).write.parquet(f"{place}/categories.parquet")
    columns = {"categories": 2, "competitions": 6, "complexes": 2, "venues": 7, "competitors": 5, "competitor_rankings": 7}
    for again in (False, True):
        report = {r.table_name: (r.existed, r.columns, r.rows) for r in jobs.create_missing_tables(spark, place).collect()}
        assert report == {t: (again or t == "categories", n, int(t == "categories")) for t, n in columns.items()}
    assert all(read_table(spark, place, t).schema == spec.schema for t, spec in TABLES.items())
