"""Near-duplicate documents by consistent weighted sampling over TF-IDF word shingles.

Each text is a weighted set: its five-word shingles, weighted by their count in the text
times their inverse document frequency. Improved consistent weighted sampling draws a
signature whose values agree between two texts with the probability of their weighted
Jaccard similarity. Texts that agree in a band of values are compared exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallypoint.llm import similar
from rallypoint.llm.stored import stored, text_session
from rallypoint.llm.words import mix, shingles, slices, text_bytes, words

SIMILARITY = 0.8
#: 16 bands of 4 values: two texts of similarity 0.8 share no band with a probability of 2 in 10,000.
SAMPLES, BAND_ROWS = 64, 4
#: Shingles in fewer than this share of the documents all have the highest weight.
RARE = 0.01
#: Document frequencies are counted in this many cells. A cell holds 0.06% of the documents for
#: every 600 distinct shingles of a mean document, whatever the size of the corpus.
CELLS, SLICES = 1 << 20, 64


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """The class of near-duplicates that each document belongs to.

    Returns one row per input row: the id, ``class_id`` (the smallest id of the class) and
    ``links`` (verified links of the text with different texts, copies not counted; a text
    linked to the same class through others may have few). Equal texts are in one class.
    Texts whose weighted Jaccard similarity is ``similarity`` or more are linked, and
    linked texts are in one class. A null text is alone; so is a text without words,
    but for its exact copies. Texts of one to four words are a single shingle.
    """
    text_session(documents)
    source = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    weigh = shingle_weights(source)
    rows = stored(
        source.select("id", F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("text_id"), "text").mapInArrow(
            _signatures(weigh), f"id {source.schema['id'].dataType.simpleString()}, text_id long, signature array<int>"
        ),
        "text-signatures",
    )
    keys = rows.where("signature IS NOT NULL").select(
        F.col("text_id").alias("id"), F.explode(similar.band_keys("signature", SAMPLES, BAND_ROWS)).alias("key")
    )
    shared = stored(similar.shared_keys(keys.distinct()), "shared-bands")
    wanted = shared.select(F.col("id").alias("text_id")).distinct()
    # copies are combined before they are moved, so a text that very many documents share makes no large task
    texts = source.where("text IS NOT NULL").groupBy(F.xxhash64("text").alias("text_id")).agg(F.first("text").alias("text"))
    items = texts.join(wanted, "text_id", "left_semi").select(F.col("text_id").alias("id"), "text")
    links, roots = similar.verified_links(shared, stored(items, "similar-candidates"), weighted_shingles(weigh), similarity)
    return _classes(rows.select("id", "text_id"), links, roots).withColumnRenamed("id", id_col)


def keep_first(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """One document of each class of near-duplicates, with all its columns.

    The one with the smallest id stays; of rows that share this id, one stays. Rows without
    an id stay.
    """
    classes = near_duplicates(documents, id_col, text_col, similarity)
    others = stored(classes.where(F.col(id_col) != F.col("class_id")).select(F.col(id_col).alias("_id")), "duplicate-ids")
    repeated = classes.where(F.col(id_col).isNotNull()).groupBy(id_col).count().where("count > 1")
    kept = documents.join(others, F.col(id_col) == F.col("_id"), "left_anti")
    if repeated.isEmpty():
        return kept
    return kept.where(F.col(id_col).isNull()).union(kept.where(F.col(id_col).isNotNull()).dropDuplicates([id_col]))


def _classes(rows: DataFrame, links: DataFrame, roots: DataFrame) -> DataFrame:
    """Rows (id, text_id) with the smallest id of their class and their text's number of links."""
    links = links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("l")).select("l.*")
    counts = links.distinct().groupBy(F.col("a").alias("text_id")).agg(F.count("*").alias("links"))
    roots = roots.select(F.col("id").alias("text_id"), "root")
    texts = rows.where("text_id IS NOT NULL").groupBy("text_id").agg(F.min("id").alias("first"))
    texts = texts.join(roots, "text_id", "left").withColumn("root", F.coalesce("root", "text_id"))
    firsts = texts.groupBy("root").agg(F.min("first").alias("class_id"))
    texts = texts.join(firsts, "root").join(counts, "text_id", "left").select("text_id", "class_id", "links")
    return rows.join(texts, "text_id", "left").select(
        "id", F.coalesce("class_id", "id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links")
    )


Weights = Callable[[np.ndarray], np.ndarray]


def shingle_weights(source: DataFrame) -> Weights:
    """The inverse document frequency of shingle hashes, from all texts of ``source``.

    Frequencies are counted in a table of fixed size in two places for each shingle, of which
    the smaller counts. The table is all that reaches the driver and the executors.
    """
    parts = source.select("text").mapInArrow(_count_cells, "slice int, total long, cells binary").groupBy("slice").applyInArrow(
        _add_cells, "slice int, total long, cells binary"
    )
    total, table = 0, np.zeros(CELLS, np.int64)
    for row in parts.toLocalIterator():
        total = row["total"]
        table[row["slice"] * (CELLS // SLICES) :][: CELLS // SLICES] = np.frombuffer(row["cells"], np.int64)
    rare = max(1.0, RARE * total)
    weights = np.log(max(total, 1) / np.maximum(table, rare)).astype(np.float32) + np.float32(0.1)
    shared = source.sparkSession.sparkContext.broadcast(weights)

    def weigh(hashes: np.ndarray) -> np.ndarray:
        table = shared.value
        one, two = _cells(hashes)
        return np.maximum(table[one], table[two])

    return weigh


def _cells(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (hashes >> np.uint64(22)).astype(np.int64) % CELLS, (hashes % np.uint64(CELLS)).astype(np.int64)


def _count_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, one, two = 0, np.zeros(CELLS, np.int32), None
    for batch in batches:
        column = batch.column(0)
        total += len(column)
        for at, to in slices(column):
            hashes, _, _ = counted(column.slice(at, to - at))
            for cells in _cells(hashes):
                one += np.bincount(cells, minlength=CELLS).astype(np.int32)
    size = CELLS // SLICES
    data = [one[k * size : (k + 1) * size].tobytes() for k in range(SLICES)]
    if total:
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(SLICES), pa.int32()), pa.array([total] * SLICES, pa.int64()), pa.array(data, pa.binary())],
            ["slice", "total", "cells"],
        )


def _add_cells(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, cells = 0, np.zeros(CELLS // SLICES, np.int64)
    for batch in batches:
        total += sum(batch.column("total").to_pylist())
        for part in batch.column("cells"):
            cells += np.frombuffer(part.as_buffer(), np.int32)
    yield pa.RecordBatch.from_arrays(
        [pa.array([key[0].as_py()], pa.int32()), pa.array([total], pa.int64()), pa.array([cells.tobytes()], pa.binary())],
        ["slice", "total", "cells"],
    )


def counted(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each text, their counts in it, and where each text's begin.

    Shingles are told apart by 44 bits of their hash; the column has under 2**20 texts.
    """
    hashes, first = shingles(words(text_bytes(column)))
    text = np.repeat(np.arange(len(column), dtype=np.uint64) << np.uint64(44), np.diff(first))
    keys = np.sort(text | (hashes >> np.uint64(20)))
    begin = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    counts = np.diff(begin, append=len(keys))
    return keys[begin] & np.uint64((1 << 44) - 1), counts, np.searchsorted(begin, first)


def _signatures(weigh: Weights) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column, parts = batch.column("text"), []
            for at, to in slices(column, 1 << 19):
                hashes, counts, first = counted(column.slice(at, to - at))
                parts.append(weighted_samples(hashes, counts * weigh(hashes), first))
            signature = pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("text_id"), signature], ["id", "text_id", "signature"])

    return run


_HALF = np.float32(2**-16)


def _uniforms(hashes: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """32 random bits for each hash, and two uniform numbers between 0 and 1 made of their halves."""
    bits = hashes * np.uint32((seed * 0x9E3779B1 | 1) & 0xFFFFFFFF)
    bits ^= bits >> np.uint32(15)
    bits *= np.uint32(0x85EBCA6B)
    bits ^= bits >> np.uint32(13)
    high = ((bits >> np.uint32(16)).view(np.int32).astype(np.float32) + np.float32(0.5)) * _HALF
    low = ((bits & np.uint32(0xFFFF)).view(np.int32).astype(np.float32) + np.float32(0.5)) * _HALF
    return bits, high, low


def weighted_samples(hashes: np.ndarray, weights: np.ndarray, first: np.ndarray) -> pa.Array:
    """The signature of each weighted set: one sampled (element, level) per sample; null if empty."""
    full = np.flatnonzero(np.diff(first))
    begin = first[:-1][full]
    log_weights = np.log(weights).astype(np.float32)
    mixed = mix(hashes)
    one, two = mixed.astype(np.uint32), (mixed >> np.uint64(32)).astype(np.uint32)
    out = np.zeros((len(first) - 1, SAMPLES), np.int32)
    for k in range(SAMPLES if len(full) else 0):
        # rate and c follow Gamma(2, 1); the smallest ln(c) - rate (level - offset + 1) is sampled
        bits, high, low = _uniforms(one, 2 * k + 1)
        rate = -np.log(high * low)
        more, high, low = _uniforms(two, 2 * k + 2)
        score = np.log(-np.log(high * low))
        offset = (((bits ^ more) * np.uint32(0xC2B2AE35)) >> np.uint32(8)).view(np.int32).astype(np.float32) * np.float32(2**-24)
        level = np.floor(log_weights / rate + offset)
        score -= rate * (level - offset + 1)
        order = score.view(np.int32)
        order ^= (order >> 31) & 0x7FFFFFFF
        packed = np.empty((len(order), 2), np.int32)
        packed[:, 1] = order
        packed[:, 0] = one.view(np.int32) ^ (level.astype(np.int32) * np.int32(0x5EBCA6B))
        lowest = np.minimum.reduceat(packed.view(np.int64).ravel(), begin)
        out[full, k] = lowest.astype(np.int32)
    ends = np.concatenate([[0], np.cumsum(np.where(np.diff(first) > 0, SAMPLES, 0))]).astype(np.int32)
    flat = pa.array(out[full].ravel(), pa.int32())
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat, mask=pa.array(np.diff(first) == 0))


def weighted_shingles(weigh: Weights) -> similar.Sets:
    """The sets of distinct shingles of texts, each weighted by its count times its document weight."""

    def sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hashes, counts, first = counted(column)
        return hashes, counts * weigh(hashes), first

    return sets
