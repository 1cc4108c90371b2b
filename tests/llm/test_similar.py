"""The search for links between similar texts against comparing every two texts."""

import random

import numpy as np
import pyarrow as pa

from rallypoint.llm import near_duplicates, similar


def smallest_connected(ids, links):
    root = {i: i for i in ids}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        root[b] = a
    return {i: top(i) for i in ids}


def test_separately_edited_copies(spark):
    # made-up copies of one text, each with its own changed words
    draw = random.Random(5)
    template = [f"w{draw.randrange(10**6)}" for _ in range(300)]
    share = [draw.choice([0.003, 0.01, 0.02]) for _ in range(60)]
    texts = [" ".join(f"x{draw.randrange(10**9)}" if draw.random() < p else w for w in template) for p in share]
    others = [f"other text {k}" for k in range(3000)]
    documents = spark.createDataFrame(list(enumerate(texts + others)), "doc_id long, text string").repartition(4)
    sets = near_duplicates.weighted_shingles(near_duplicates.shingle_weights(documents))
    links, column = [], pa.array(texts)
    for i in range(1, len(texts)):
        alike = similar.jaccard(column.take(pa.array([i] * i)), column.slice(0, i), sets)
        links += [(i, j) for j in range(i) if alike[j] >= near_duplicates.SIMILARITY]
    expected = smallest_connected(range(len(texts)), links)
    assert 5 < len(set(expected.values())) < 50
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicates(documents).where("doc_id < 60").collect()}
    assert got == expected


def test_links_within_a_large_bucket():
    # made-up sets with ties, equal sets, an empty one and sets that are connected already
    draw = np.random.default_rng(7)
    sets = [np.flatnonzero(draw.random(40) < draw.choice([0.5, 0.9])) for _ in range(120)] + [np.zeros(0, np.int64)]
    sets += sets[:5]
    n = len(sets)
    roots = np.where(np.arange(n) < 10, 0, np.arange(n))
    block = draw.integers(0, 2, n)

    def alike(i, j):
        common = len(np.intersect1d(sets[i], sets[j]))
        return common > 0 and common >= 0.8 * (len(sets[i]) + len(sets[j]) - common)

    elements, sizes = np.concatenate(sets).astype(np.uint64), np.array([len(s) for s in sets])
    known = [(int(r), i) for i, r in enumerate(roots)]
    for sides in (None, block):
        pairs = [(i, j) for i in range(n) for j in range(i) if alike(i, j) and (sides is None or sides[i] != sides[j])]
        found = similar.new_links(elements, np.ones(len(elements), np.float32), sizes, roots, sides, 0.8)
        assert all(alike(i, j) for i, j in found) and len(found) < n
        assert smallest_connected(range(n), known + found) == smallest_connected(range(n), known + pairs)
