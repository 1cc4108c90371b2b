"""Links between similar texts, found from their signatures and verified on the texts.

Texts whose signatures agree in a band share a bucket, and every two texts of a bucket end up
compared or connected by links. First the few texts of a small bucket are compared with each
other, and in a larger one a single text, the hub, with all others. That connects most copies.
A bucket whose texts are still not all connected is cut into blocks of bounded size, and one task
compares a block with itself or with another. It puts out only links that connect texts which
were not connected yet, so the comparisons within a large bucket never become rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rallypoint.llm.components import components
from rallypoint.llm.words import mix, ranges, slices, text_bytes

#: In buckets of up to this many texts each two are compared in the first round.
FEW = 16
#: Bytes of text in a block; a task holds two blocks.
BLOCK_BYTES = 4 << 20

#: Turns a text column into weighted sets: the distinct elements of each text in order, their weights, and where each text's begin.
Sets = Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]


def band_keys(signature: str, samples: int, rows: int) -> Column:
    """An array of bucket keys: one for each run of ``rows`` signature values."""
    return F.array(*(F.xxhash64(F.lit(k), F.slice(signature, k + 1, rows)) for k in range(0, samples - rows + 1, rows)))


def shared_keys(keys: DataFrame) -> DataFrame:
    """The rows (key, id) whose key several ids have, with the number of these ids."""
    size = keys.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    return keys.join(size, "key")


def hub_pairs(shared: DataFrame) -> DataFrame:
    """Pairs (id, hub): every two texts of a small bucket, and the hub of a larger one with each other text.

    The hub is the text with the smallest hash, so the same text is the hub of many of its buckets.
    """
    place = F.struct(F.xxhash64("id"), "id")
    first = shared.where(F.col("size") > FEW).groupBy("key").agg(F.min(place)["id"].alias("hub"))
    hub = first.union(shared.where(F.col("size") <= FEW).select("key", F.col("id").alias("hub")))
    pairs = shared.join(hub, "key").where("id <> hub")
    return pairs.select(F.least("id", "hub").alias("id"), F.greatest("id", "hub").alias("hub")).distinct()


def verified_links(
    shared: DataFrame, items: DataFrame, sets: Sets, similarity: float, likely: Callable[[DataFrame], DataFrame] = lambda pairs: pairs
) -> tuple[DataFrame, DataFrame]:
    """Links (a, b) between ids whose texts have a weighted Jaccard similarity of ``similarity``
    or more, and the ``components`` that they form.

    ``shared`` has the buckets, from ``shared_keys``; ``items`` the id and text of every id in them.
    ``likely`` may drop pairs (id, hub) that can't be similar before their texts are joined.
    """
    hub = items.select(F.col("id").alias("hub"), F.col("text").alias("hub_text"))
    pairs = likely(hub_pairs(shared)).join(items, "id").join(hub, "hub")
    links = pairs.mapInArrow(_judge(sets, similarity), "a long, b long").checkpoint()
    roots = components(links)

    left = shared.where(F.col("size") > FEW).select("key", "id").join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    split = left.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    left = left.join(split.select("key"), "key", "left_semi").checkpoint()
    if left.isEmpty():
        return links, roots
    more = _blocks(left, items).groupBy("key", "one", "two").applyInArrow(_compare(sets, similarity), "a long, b long").checkpoint()
    # the roots found so far stand for the earlier links
    return links.union(more), components(more.union(roots.select(F.col("id").alias("a"), F.col("root").alias("b"))))


def _blocks(left: DataFrame, items: DataFrame) -> DataFrame:
    """Each text of a bucket once for every pair (one, two) of blocks that its own block is in."""
    sized = left.join(items.select("id", F.octet_length("text").alias("bytes")), "id")
    blocks = sized.groupBy("key").agg(F.ceil(F.sum("bytes") / BLOCK_BYTES).cast("int").alias("blocks"))
    rows = left.join(blocks, "key").withColumn("block", F.pmod(F.xxhash64("id", F.lit(1)), F.greatest("blocks", F.lit(1))).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.greatest("blocks", F.lit(1)) - 1)))
    rows = rows.select("key", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"), "block", "id", "root")
    return rows.join(items, "id")


def _judge(sets: Sets, similarity: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = batch.column("text"), batch.column("hub_text")
            for at, to in ranges(text_bytes(left).offsets[1:] + text_bytes(right).offsets[1:], 1 << 20):
                same = jaccard(left.slice(at, to - at), right.slice(at, to - at), sets) >= similarity
                found = batch.slice(at, to - at).filter(pa.array(same))
                yield pa.RecordBatch.from_arrays([found.column("id"), found.column("hub")], ["a", "b"])

    return run


def jaccard(left: pa.Array, right: pa.Array, sets: Sets) -> np.ndarray:
    """The weighted Jaccard similarity of each pair of texts; 0 where one has no elements."""
    sides = []
    for column in (left, right):
        elements, weights, first = sets(column)
        pair = np.repeat(np.arange(len(column)), np.diff(first))
        sides.append((elements ^ mix(pair.astype(np.uint64)), weights, pair))
    (a, wa, pair_a), (b, wb, pair_b) = sides
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    n = len(left)
    common = np.bincount(pair_a[i], np.minimum(wa[i], wb[j]), n)
    total = np.bincount(pair_a, wa, n) + np.bincount(pair_b, wb, n) - common
    return np.divide(common, total, out=np.zeros(n), where=total > 0)


def _compare(sets: Sets, similarity: float) -> Callable[[tuple, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, parts = [], []
        for batch in batches:
            rows.append([batch.column(c).to_numpy() for c in ("id", "root", "block")])
            text = batch.column("text")
            parts += [sets(text.slice(at, to - at)) for at, to in slices(text)]
        ids, roots, block = (np.concatenate(x) for x in zip(*rows, strict=True))
        sizes = np.concatenate([np.diff(first) for _, _, first in parts])
        elements, weights = (np.concatenate([p[k] for p in parts]) for k in (0, 1))
        links = new_links(elements, weights, sizes, roots, block if key[1] != key[2] else None, similarity)
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])

    return run


def new_links(
    elements: np.ndarray, weights: np.ndarray, sizes: np.ndarray, roots: np.ndarray, block: np.ndarray | None, similarity: float
) -> list[tuple[int, int]]:
    """Links between weighted sets that connect them as far as links of ``similarity`` or more do.

    ``sizes`` has the number of elements of each set. Sets of equal ``roots`` are connected already.
    With ``block``, only sets of different blocks are compared.
    """
    n = len(sizes)
    owner = np.repeat(np.arange(n), sizes)
    total = np.bincount(owner, weights, n)
    # by total weight: a set can only be similar to those that follow it up to a certain weight
    order = np.argsort(total, kind="stable")
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    total, group = total[order], np.unique(roots, return_inverse=True)[1][order]
    side = None if block is None else block[order]
    last = np.searchsorted(total, total / similarity * (1 + 1e-6), "right")
    # an element that one set alone has is never common
    _, element, count = np.unique(elements, return_inverse=True, return_counts=True)
    several = np.flatnonzero(count[element] > 1)
    several = several[np.argsort(place[owner[several]], kind="stable")]
    element, weights = element[several], weights[several]
    first = np.searchsorted(place[owner[several]], np.arange(n + 1))
    own, links = np.zeros(len(count), weights.dtype), []
    for i in range(n):
        others = group[i + 1 : last[i]] != group[i]
        if side is not None:
            others &= side[i + 1 : last[i]] != side[i]
        if first[i] == first[i + 1] or not others.any():
            continue
        at, to = first[i + 1], first[last[i]]
        mine = element[first[i] : first[i + 1]]
        own[mine] = weights[first[i] : first[i + 1]]
        sums = np.concatenate([[0], np.cumsum(np.minimum(own[element[at:to]], weights[at:to]), dtype=np.float64)])
        own[mine] = 0
        common = np.diff(sums[first[i + 1 : last[i] + 1] - at])
        alike = common >= similarity * (total[i] + total[i + 1 : last[i]] - common)
        for j in (np.flatnonzero(alike & others) + i + 1).tolist():
            if group[j] != group[i]:
                group[group == group[j]] = group[i]
                links.append((int(order[i]), int(order[j])))
    return links
