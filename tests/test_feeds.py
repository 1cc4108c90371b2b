"""Feed parsing, normalising and checks against the plain-Python statement of the rules."""

import collections
import json

import feed_rules as R
import pytest

from rallypoint import jobs


def as_set(df):
    return collections.Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def docs(location):
    return R.load_documents(f"{location}/feed_documents.parquet")


def test_parse_feed_documents(spark, location, docs):
    got = {r.document_id: (r.status, r.body_chars) for r in jobs.parse_feed_documents(spark, location).collect()}
    want = {d["document_id"]: (R.decode(d["body"])[0], None if d["body"] is None else len(d["body"]))
            for d in docs}
    assert got == want


def test_feed_lists(spark, location, docs):
    want = collections.Counter()
    lists = {"competitions": [("categories", ("categories", "category")), ("competitions", ("competitions", "items"))],
             "complexes": [("complexes", ("complexes", "items"))],
             "doubles_rankings": [("rankings", ("rankings", "items"))]}
    for d in docs:
        status, doc = R.decode(d["body"])
        if status != "ok":
            continue
        for name, keys in lists[d["feed"]]:
            key, items = R.list_of(doc, keys)
            want[(d["document_id"], d["feed"], name, key, len(items))] += 1
    assert as_set(jobs.feed_lists(spark, location)) == want


COLUMNS = {
    "normalize_categories": ("categories", ["document_id", "item_pos", "category_id", "category_name"]),
    "normalize_competitions": ("competitions", ["document_id", "branch", "outer_pos", "item_pos", "competition_id",
                                                "competition_name", "parent_id", "type", "gender", "category_id"]),
    "normalize_complexes": ("complexes", ["document_id", "item_pos", "complex_id", "complex_name"]),
    "normalize_venues": ("venues", ["document_id", "complex_pos", "item_pos", "venue_id", "venue_name", "city_name",
                                    "country_name", "country_code", "timezone", "complex_id"]),
    "normalize_competitors": ("competitors", ["document_id", "item_pos", "competitor_id", "name", "country",
                                              "country_code", "abbreviation"]),
}


@pytest.mark.parametrize("query", sorted(COLUMNS))
def test_normalize(spark, location, docs, query):
    table, cols = COLUMNS[query]
    want = collections.Counter(tuple(r[c] for c in cols) for r in R.rows(docs, table))
    assert as_set(getattr(jobs, query)(spark, location)) == want


def test_normalize_rankings(spark, location, docs):
    cols = ["document_id", "item_pos", "rank_pos", "movement", "points", "competitions_played",
            "competitor_id", "ranking_date"]
    want = collections.Counter()
    for r in R.rows(docs, "competitor_rankings"):
        bad = ",".join(c for c in cols[2:] if r[c + "__bad"])
        want[tuple(r[c] for c in cols) + (bad,)] += 1
    got = as_set(jobs.normalize_rankings(spark, location))
    assert got == want


def test_check_required_columns(spark, location, docs):
    want = collections.Counter()
    for table in R.SPECS:
        for doc_id, path, column, rule in R.violations(R.rows(docs, table), table):
            if rule == "required":
                want[(table, doc_id, path, column, rule)] += 1
    assert as_set(jobs.check_required_columns(spark, location)) == want


def test_conform_types_and_lengths(spark, location, docs):
    want = collections.Counter()
    for table in R.SPECS:
        for doc_id, path, column, rule in R.violations(R.rows(docs, table), table):
            if rule != "required":
                want[(table, doc_id, path, column, rule)] += 1
    assert as_set(jobs.conform_types_and_lengths(spark, location)) == want


def test_feed_key_usage(spark, location, docs):
    want = collections.Counter()
    for table, spec in R.SPECS.items():
        for r in R.rows(docs, table):
            for column, paths, default, _ in spec:
                if len(paths) > 1 or default is not R.NO_DEFAULT:
                    want[(table, column, r[column + "__src"])] += 1
    got = {(a, b, c): n for a, b, c, n in jobs.feed_key_usage(spark, location).collect()}
    assert got == dict(want)


def test_check_references(spark, location, docs):
    import pyarrow.parquet as pq
    stored = {t: {r[k] for r in pq.read_table(f"{location}/{t}.parquet").to_pylist()}
              for t, k in [("categories", "category_id"), ("competitions", "competition_id"),
                           ("complexes", "complex_id"), ("competitors", "competitor_id")]}
    rows = {t: R.rows(docs, t) for t in R.SPECS}
    relations = [("competitions", "category_id", "categories", "category_id"),
                 ("competitions", "parent_id", "competitions", "competition_id"),
                 ("venues", "complex_id", "complexes", "complex_id"),
                 ("competitor_rankings", "competitor_id", "competitors", "competitor_id")]
    want = collections.Counter()
    for child, column, parent, key in relations:
        known = stored[parent] | {r[key] for r in rows[parent] if r[key] is not None}
        for r in rows[child]:
            if r[column] is not None and r[column] not in known:
                want[(child, r["document_id"], r["path"], column, r[column])] += 1
    assert as_set(jobs.check_references(spark, location)) == want


def test_split_and_explode(spark, location, docs):
    got = as_set(jobs.split_ranking_items(spark, location))
    want = collections.Counter()
    for d in docs:
        status, doc = R.decode(d["body"])
        if status != "ok" or d["feed"] != "doubles_rankings":
            continue
        _, items = R.list_of(doc, ("rankings", "items"))
        for i, it in enumerate(items):
            if isinstance(it, dict):
                comp = it.get("competitor")
                cid = R.field(it, "competitor_id", ["competitor.id", "competitor_id"], R.NO_DEFAULT, "text")[0]
                want[(d["document_id"], i, isinstance(comp, dict) and bool(comp), cid)] += 1
    assert got == want
    venues = as_set(jobs.explode_complex_venues(spark, location))
    assert sum(venues.values()) == len(R.rows(docs, "venues"))
    nested = as_set(jobs.explode_category_competitions(spark, location))
    assert sum(nested.values()) == sum(1 for r in R.rows(docs, "competitions") if r["branch"] == "nested")


def test_feed_violation_summary(spark, location, docs):
    hits = collections.defaultdict(lambda: [0, set()])
    for table in R.SPECS:
        for doc_id, path, column, rule in R.violations(R.rows(docs, table), table):
            h = hits[(table, rule, column)]
            h[0] += 1
            h[1].add(doc_id)
    want = {k: (v[0], len(v[1])) for k, v in hits.items()}
    got = {(r.table_name, r.rule, r.column_name): (r.violations, r.documents)
           for r in jobs.feed_violation_summary(spark, location).collect()}
    assert got == want
