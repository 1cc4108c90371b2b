"""Hierarchy walks against a direct walk in Python, on the stored tables and on a made-up tree."""

import collections

import pyarrow.parquet as pq

from rallypoint import jobs
from rallypoint.operators.hierarchy import (competition_descendant_counts, competition_tree_paths,
                                            quarantine_orphans)


def walk(parents, start):
    """(status, root, depth) following parent links from start."""
    seen, cur, depth = {start}, start, 0
    while True:
        p = parents[cur]
        if p is None:
            return "ok", cur, depth
        if p not in parents:
            return "missing_parent", cur, depth
        if p in seen:
            return "cycle", None, None
        seen.add(p)
        cur, depth = p, depth + 1


def below(parents, start):
    seen, out, cur = {start}, set(), start
    while True:
        p = parents.get(cur)
        if p is None or p not in parents or p in out:
            return out
        out.add(p)
        if p in seen:
            return out
        seen.add(p)
        cur = p


def check(spark, rows):
    parents = {r[0]: r[1] for r in rows}
    df = spark.createDataFrame([(i, n, p, "t", "g", c) for i, p, n, c in
                                [(r[0], r[1], r[0] + "-name", r[2] if len(r) > 2 else None) for r in rows]],
                               "competition_id string, competition_name string, parent_id string, type string, "
                               "gender string, category_id string")
    got = {r.competition_id: (r.status, r.root_id, r.depth) for r in competition_tree_paths(df).collect()}
    assert got == {i: walk(parents, i) for i in parents}
    counts = collections.Counter()
    for d in parents:
        for a in below(parents, d):
            if a != d:
                counts[a] += 1
    kids = collections.Counter(p for i, p in parents.items() if p in parents and p != i)
    got = {r.competition_id: (r.children, r.descendants) for r in competition_descendant_counts(df).collect()}
    assert got == {i: (kids[i], counts[i]) for i in parents}
    return df


def test_made_up_hierarchy(spark):
    # made-up ids: a deep chain, a missing parent, a self parent, a two-cycle with a tail
    rows = [("r", None), ("a", "r"), ("b", "a"), ("c", "b"), ("d", "c"), ("e", "d"), ("f", "e"),
            ("g", "f"), ("h", "g"), ("m", "nowhere"), ("m1", "m"), ("s", "s"), ("s1", "s"),
            ("x", "y"), ("y", "x"), ("t", "x"), ("t2", "t"), ("empty", "")]
    check(spark, rows)


def test_stored_hierarchy(spark, location):
    rows = [(r["competition_id"], r["parent_id"]) for r in pq.read_table(f"{location}/competitions.parquet").to_pylist()]
    check(spark, rows)


def test_quarantine_rounds(spark):
    # made-up: c1 has an unknown category, c2 and c3 hang below it, k is kept, p names a missing parent
    comps = spark.createDataFrame(
        [("c1", "n", None, "t", "g", "bad"), ("c2", "n", "c1", "t", "g", None), ("c3", "n", "c2", "t", "g", "k1"),
         ("k", "n", None, "t", "g", "k1"), ("p", "n", "gone", "t", "g", None), ("q", "n", "p", "t", "g", None),
         ("z", "n", "z", "t", "g", None)],
        "competition_id string, competition_name string, parent_id string, type string, gender string, "
        "category_id string")
    cats = spark.createDataFrame([("k1", "Cat")], "category_id string, category_name string")
    kept, removed = quarantine_orphans(comps, cats)
    assert {r.competition_id: r.round for r in removed.collect()} == {"c1": 1, "c2": 2, "c3": 3, "p": 1, "q": 2}
    assert {r.competition_id for r in kept.collect()} == {"k", "z"}


def test_quarantine_job(spark, location):
    removed = {r.competition_id: r.round for r in jobs.quarantine_orphans_until_stable(spark, location).collect()}
    rows = pq.read_table(f"{location}/competitions.parquet").to_pylist()
    cats = {r["category_id"] for r in pq.read_table(f"{location}/categories.parquet").to_pylist()}
    remaining = {r["competition_id"]: r for r in rows}
    ids = set(remaining)
    want, rnd = {}, 1
    first = [i for i, r in remaining.items()
             if (r["category_id"] is not None and r["category_id"] not in cats)
             or (r["parent_id"] is not None and r["parent_id"] not in ids)]
    while first:
        for i in first:
            want[i] = rnd
            del remaining[i]
        rnd += 1
        first = [i for i, r in remaining.items() if r["parent_id"] is not None and r["parent_id"] not in remaining]
    assert removed == want


def test_deep_chain_and_long_cycle(spark):
    # made-up: a chain of 600 links, and a cycle of 12 with a tail of 40 and a short one
    rows = [("c0", None)] + [(f"c{i}", f"c{i - 1}") for i in range(1, 600)]
    rows += [(f"o{i}", f"o{(i + 1) % 12}") for i in range(12)]
    rows += [("t0", "o5")] + [(f"t{i}", f"t{i - 1}") for i in range(1, 40)] + [("u", "o9")]
    check(spark, rows)
