"""Fuzzy line deduplication: MinHash over character shingles, exact Jaccard, one line per component."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rallypoint.llm import similar
from rallypoint.llm.stored import stored, text_session
from rallypoint.llm.words import mix, slices, span_hashes, text_bytes

SIMILARITY = 0.8
#: Characters of a shingle; a shorter line is one shingle. A line of 49 characters may have one changed.
SHINGLE = 5
#: Bands of a line, and hash minima in each: two lines of similarity 0.8 share no band with a probability of 8 in 10,000.
#: Lines of the same language have common shingles, so bands of fewer values would mostly join lines that are not similar.
BANDS, BAND_ROWS = 18, 5
_BLANK = " \t\r\x0b\x0c"


def similar_lines(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """The lines that each document loses, one row per input row.

    Lines are compared in lower case without blanks around them. Lines that are equal, or whose
    shingle sets have a Jaccard similarity of ``similarity`` or more, are linked; of all lines
    connected by links the first stays, by document id and line number. Lines without
    characters stay. Returns the id, ``n_lines`` and ``removed``, the numbers of the removed
    lines from 0 in order. A null text has no lines. Rows that share an id and a text are copies: each
    repeats the other's lines, and the first of them keeps its own.
    """
    text_session(documents)
    source = documents.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), F.split(text_col, "\n").alias("lines"))
    # trimming is slow, and few lines need it
    outer = F.substring("text", 1, 1).isin(*_BLANK) | F.substring("text", -1, 1).isin(*_BLANK)
    trimmed = F.when(outer, F.trim("text", F.lit(_BLANK))).otherwise(F.col("text"))
    every = source.select("id", "row", F.posexplode("lines").alias("line", "text")).withColumn("text", trimmed)
    every = every.where("text <> ''").withColumn("text", F.lower("text"))
    every = every.withColumn("line_id", F.xxhash64("text"))
    places = stored(every.select("id", "row", "line", "line_id"), "line-places")
    # keys are made once for each different line
    lines = stored(every.groupBy(F.col("line_id").alias("id")).agg(F.first("text").alias("text")), "different-lines", "zstd")
    keys = lines.mapInArrow(_keys, "id long, key long")
    # nearly all keys belong to one line only: counting them in a window moves each key once
    size = F.count("*").over(Window.partitionBy("key"))
    shared = stored(keys.withColumn("size", size).where("size > 1"), "line-bands")
    items = lines.join(shared.select("id").distinct(), "id", "left_semi")
    items = stored(items.mapInArrow(_sketched, "id long, text string, sketch long"), "line-candidates", "zstd")
    _, roots = similar.verified_links(shared, items.drop("sketch"), shingle_sets, similarity, _likely(items.select("id", "sketch"), similarity))
    roots = roots.select(F.col("id").alias("line_id"), "root")

    # the first place of each component, from the first places of its lines
    order = F.struct("id", "row", "line")
    first = places.groupBy("line_id").agg(F.min(order).alias("first"), F.count("*").alias("n")).join(roots, "line_id", "left")
    first = first.withColumn("root", F.coalesce("root", "line_id"))
    best = first.groupBy("root").agg(F.min("first").alias("kept"), F.sum("n").alias("all")).where("all > 1")
    best = first.join(best, "root").select("line_id", "kept")
    removed = places.join(best, "line_id").where(order != F.col("kept"))
    removed = removed.groupBy("row").agg(F.array_sort(F.collect_list("line")).alias("removed"))
    rows = source.select("id", "row", F.coalesce(F.size("lines"), F.lit(0)).alias("n_lines")).withColumn("n_lines", F.greatest("n_lines", F.lit(0)))
    return rows.join(removed, "row", "left").select(
        F.col("id").alias(id_col), "n_lines", F.coalesce("removed", F.array().cast("array<int>")).alias("removed")
    )


def _shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of each line, and where each line's begin."""
    text = text_bytes(column)
    # where characters begin: at all bytes but the continuation bytes of UTF-8
    begin = np.append(np.flatnonzero((text.data & 0xC0) != 0x80), len(text.data))
    line = np.searchsorted(begin, text.offsets)
    size = np.diff(line)
    count = np.maximum(size - SHINGLE + 1, (size > 0).astype(np.int64))
    first = np.concatenate([[0], np.cumsum(count)])
    start = np.repeat(line[:-1] - first[:-1], count) + np.arange(first[-1])
    end = np.minimum(start + SHINGLE, np.repeat(line[1:], count))
    return span_hashes(text, begin[start], begin[end]), first


def _minima(lines: pa.Array, count: int, seed: int) -> Iterator[tuple[int, int, int, np.ndarray]]:
    """For rows ``at`` to ``to`` and each k below ``count``: the least of their shingles in the k-th random order."""
    factors = (mix(np.arange(count, dtype=np.uint64), seed) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    for at, to in slices(lines, 1 << 18):
        hashes, first = _shingles(lines.slice(at, to - at))
        # the hashes are mixed already, so a multiplication is enough to put them in another order
        low = (hashes >> np.uint64(32)).astype(np.uint32)
        mixed = np.empty_like(low)
        for k, factor in enumerate(factors):
            np.multiply(low, factor, out=mixed)
            yield at, to, k, np.minimum.reduceat(mixed, first[:-1])


def band_keys(lines: pa.Array) -> np.ndarray:
    """The bucket keys of each line: a row of ``BANDS`` hashes, each of ``BAND_ROWS`` minima over its shingles."""
    keys = np.zeros((len(lines), BANDS), np.uint64)
    for at, to, k, least in _minima(lines, BANDS * BAND_ROWS, 0):
        band = k // BAND_ROWS
        keys[at:to, band] = mix(keys[at:to, band] + least, band)
    return keys


def sketches(lines: pa.Array) -> np.ndarray:
    """Two bits of each of 32 minima for each line: similar lines have most of these pairs of bits in common."""
    bits = np.zeros(len(lines), np.uint64)
    for at, to, k, least in _minima(lines, 32, 1):
        bits[at:to] |= (mix(least.astype(np.uint64)) & np.uint64(3)) << np.uint64(2 * k)
    return bits


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bits = sketches(batch.column("text")).view(np.int64)
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("text"), pa.array(bits)], ["id", "text", "sketch"])


def _likely(sketched: DataFrame, similarity: float) -> Callable[[DataFrame], DataFrame]:
    """Keeps the pairs (id, hub) whose sketches don't rule out that they are similar, before their texts are moved.

    Lines of that similarity differ in more than ``most`` minima with a probability of about 2 in 100,000.
    """
    differ = (1 - similarity) * 3 / 4
    most = int(32 * differ + 4.9 * (32 * differ * (1 - differ)) ** 0.5)
    hubs = sketched.select(F.col("id").alias("hub"), F.col("sketch").alias("other"))
    bits = F.col("sketch").bitwiseXOR(F.col("other"))
    # one bit for each minimum whose two bits are not equal
    differing = F.bit_count(bits.bitwiseOR(F.shiftrightunsigned(bits, 1)).bitwiseAND(F.lit(0x5555555555555555)))
    return lambda pairs: stored(pairs.join(sketched, "id").join(hubs, "hub").where(differing <= most).select("id", "hub"), "line-pairs")


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = band_keys(batch.column("text"))
        ids = np.repeat(batch.column("id").to_numpy(), BANDS)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(keys.ravel().view(np.int64))], ["id", "key"])


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each line, weights of 1, and where each line's begin."""
    hashes, first = _shingles(column)
    # sorted by line and 40 bits of the hash in one number, which is much faster than by two columns
    line = np.repeat(np.arange(len(column), dtype=np.uint64), np.diff(first))
    both = np.sort((line << np.uint64(40)) | (hashes >> np.uint64(24)))
    both = both[np.flatnonzero(np.diff(both, prepend=~both[:1]))]
    begin = np.searchsorted(both, np.arange(len(column) + 1, dtype=np.uint64) << np.uint64(40))
    return both & np.uint64((1 << 40) - 1), np.ones(len(both), np.float32), begin
