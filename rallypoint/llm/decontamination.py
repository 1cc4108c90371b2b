"""Benchmark items that documents contain, found by MinHash containment search.

The items are the query set. Each is known by its smallest shingle hashes, a MinHash
sketch. A document that contains most of an item contains most of the sketch, however long
the document is. Items are partitioned by size: each partition has its own sketch length and
its own number of sketch values that a document must have. Pairs that pass are verified by
the exact share of the item's shingles in the document.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from rallypoint.llm.stored import text_session
from rallypoint.llm.words import shingles, slices, text_bytes, words

CONTAINMENT = 0.8
SKETCH = 16
#: The chance that an item of exactly the containment wanted fails its partition's sketch test.
MISS = 1e-4
#: Items are searched in blocks of about this many shingles; each block is one pass over the documents.
BLOCK_SHINGLES = 1 << 21


class Block(NamedTuple):
    """Items with their sketches, sorted by hash, and all their shingles."""

    ids: list
    sketch: np.ndarray
    sketch_item: np.ndarray
    needed: np.ndarray
    shingles: np.ndarray
    first: np.ndarray
    #: for the lower 16 bits of a hash, whether any sketch value has them
    mask: np.ndarray


def contained_items(
    documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", containment: float = CONTAINMENT,
) -> DataFrame:
    """Pairs of document and benchmark item where the document contains the item.

    Containment is the share of the item's distinct five-word shingles, in lower case, that the
    document has. Returns the document's id, the item's id and ``containment``, one row per
    document row and item. Items without words, and null texts, match nothing; an item of one to
    four words matches only a document of the same words.
    """
    text_session(documents)
    item_type = benchmark.schema[item_col].dataType.simpleString()
    found = None
    for search in _searches(documents, benchmark, item_col, text_col, containment):
        each = documents.select(F.col(id_col), F.explode(_hits(search, item_type)(F.lower(text_col))).alias("hit"))
        each = each.select(id_col, F.col("hit.item").alias(item_col), "hit.containment")
        found = each if found is None else found.union(each)
    if found is None:
        kind = documents.schema[id_col].dataType.simpleString()
        found = documents.sparkSession.createDataFrame([], f"`{id_col}` {kind}, `{item_col}` {item_type}, containment double")
    return found


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", containment: float = CONTAINMENT
) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""
    text_session(documents)
    for search in _searches(documents, benchmark, item_col, text_col, containment):
        documents = documents.where(_clean(search)(F.lower(text_col)))
    return documents


Search = Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray, list]]


def _hits(search: Search, item_type: str) -> Callable[[Column], Column]:
    @F.arrow_udf(f"array<struct<item: {item_type}, containment: double>>")
    def hits(text: pa.Array) -> pa.Array:
        doc, item, share, ids = search(text)
        values = pa.StructArray.from_arrays([pa.array([ids[i] for i in item]), pa.array(share)], ["item", "containment"])
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(doc, np.arange(len(text) + 1)), pa.int32()), values)

    return hits


def _clean(search: Search) -> Callable[[Column], Column]:
    @F.arrow_udf("boolean")
    def clean(text: pa.Array) -> pa.Array:
        mask = np.ones(len(text), bool)
        mask[search(text)[0]] = False
        return pa.array(mask)

    return clean


def _searches(documents: DataFrame, benchmark: DataFrame, item_col: str, text_col: str, containment: float) -> Iterator[Search]:
    """A search function for each block of items."""
    rows = benchmark.where(F.col(item_col).isNotNull() & F.col(text_col).isNotNull())
    rows = rows.select(F.col(item_col).alias("item"), item_shingles(F.lower(text_col)).alias("shingles")).where("size(shingles) > 0")
    block, size = [], 0
    for row in rows.toLocalIterator():
        block.append((row["item"], np.array(row["shingles"], np.int64).view(np.uint64)))
        size += len(row["shingles"])
        if size >= BLOCK_SHINGLES:
            yield _search(documents, _block(block, containment), containment)
            block, size = [], 0
    if block:
        yield _search(documents, _block(block, containment), containment)


@F.arrow_udf(ArrayType(LongType()))
def item_shingles(text: pa.Array) -> pa.Array:
    """The distinct shingle hashes of each text in ascending order."""
    hashes, first = shingles(words(text_bytes(text)))
    each = [np.unique(hashes[a:b]).view(np.int64) for a, b in zip(first[:-1], first[1:], strict=True)]
    return pa.array(each, pa.list_(pa.int64()))


def needed_hits(size: int, containment: float) -> tuple[int, int]:
    """Sketch length for items of the partition that ``size`` is in, and the hits a document needs."""
    if size <= SKETCH:
        return size, max(1, math.ceil(containment * size - 1e-9))
    hits, below = 0, 0.0
    while (below := below + math.comb(SKETCH, hits) * containment**hits * (1 - containment) ** (SKETCH - hits)) <= MISS:
        hits += 1
    return SKETCH, max(1, hits)


def _block(items: list, containment: float) -> Block:
    sketch, owner, needed = [], [], []
    for i, (_, hashes) in enumerate(items):
        length, hits = needed_hits(len(hashes), containment)
        sketch.append(hashes[:length])
        owner.append(np.full(length, i))
        needed.append(hits)
    sketch, owner = np.concatenate(sketch), np.concatenate(owner)
    order = np.argsort(sketch)
    mask = np.zeros(1 << 16, bool)
    mask[(sketch & np.uint64(0xFFFF)).astype(np.int64)] = True
    first = np.concatenate([[0], np.cumsum([len(h) for _, h in items])])
    return Block([i for i, _ in items], sketch[order], owner[order], np.array(needed), np.concatenate([h for _, h in items]), first, mask)


def _search(documents: DataFrame, block: Block, containment: float) -> Search:
    shared = documents.sparkSession.sparkContext.broadcast(tuple(block))

    def search(text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, list]:
        block = Block(*shared.value)
        parts = [(at, *_contained(text.slice(at, to - at), block, containment)) for at, to in slices(text)]
        doc = np.concatenate([at + p for at, p, _, _ in parts] or [np.zeros(0, np.int64)])
        item = np.concatenate([p for _, _, p, _ in parts] or [np.zeros(0, np.int64)])
        return doc, item, np.concatenate([p for *_, p in parts] or [np.zeros(0)]), block.ids

    return search


def _contained(text: pa.Array, block: Block, containment: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document and item numbers, in this order, and the containment of each pair."""
    hashes, first = shingles(words(text_bytes(text)))
    likely = np.flatnonzero(block.mask[(hashes & np.uint64(0xFFFF)).astype(np.int64)])
    doc = np.searchsorted(first, likely, "right") - 1
    begin, end = (np.searchsorted(block.sketch, hashes[likely], side) for side in ("left", "right"))
    times = end - begin
    place = np.repeat(begin - np.concatenate([[0], np.cumsum(times)[:-1]]) if len(times) else begin, times) + np.arange(times.sum())
    # a shingle that a document repeats is one hit
    hits = np.unique(np.column_stack([np.repeat(doc, times), place]), axis=0)
    pairs, counts = np.unique(np.column_stack([hits[:, 0], block.sketch_item[hits[:, 1]]]), axis=0, return_counts=True)
    pairs = pairs[counts >= block.needed[pairs[:, 1]]]
    share = np.array([
        np.isin(block.shingles[block.first[i] : block.first[i + 1]], hashes[first[d] : first[d + 1]]).mean() for d, i in pairs.tolist()
    ], np.float64)
    pairs, share = pairs[share >= containment], share[share >= containment]
    return pairs[:, 0], pairs[:, 1], share

