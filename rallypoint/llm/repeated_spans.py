"""Removal of long byte strings that occur earlier in the corpus, by sparse prefix doubling.

A suffix array by prefix doubling ranks all positions by their first h bytes, then by pairs
of ranks h apart, until a position is unique or the threshold length is reached. A position
that is unique at the start never has to be ranked, so ranking begins at chosen places:

1. Anchors. Of the 32-byte strings in a window of the threshold length, the one with the
   smallest hash is the window's anchor, and equal windows have equal anchors. Anchors that
   occur once are unique; the windows around them are dropped.
2. Surroundings. Anchors are ranked again by all bytes that a window with this anchor can
   have. Where these repeat, every such window repeats, and only the first place goes on.
3. Sides. A window with the anchor covers the 34 bytes before it or the 34 after it. Where both
   these 66-byte strings are unique, so is every window.
4. Windows. The windows that are left are ranked by the pair of their first and last 64 bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rallypoint.llm.stored import partitioned, stored, text_session
from rallypoint.llm.words import Text, mix, slices, span_hashes, text_bytes

LENGTH, ANCHOR, HALF = 100, 32, 64
_REACH = LENGTH - ANCHOR
_SIDE = _REACH // 2
#: Repeated anchors are marked in a bit table of this fixed size. A crowded table lets unique anchors through, which later steps drop.
TABLE_BITS, TABLE_PARTS = 28, 64


def remove_repeats(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without the bytes that a 100-byte string found earlier covers.

    Earlier means in a document with a smaller id (of rows that share an id, any one comes
    first), or further left in the same document. Strings are compared on the input. Returns
    one row per input row: the id, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs), ``kept_sha256`` and ``kept`` (the remaining bytes). A null text counts as empty.
    """
    spark = text_session(documents)
    source = documents.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    source = source.withColumn("text_id", F.xxhash64("text"))
    texts = partitioned(source.groupBy("text_id").agg(F.min("id").alias("first_id"), F.first("text").alias("text")), "text_id", "repeat-texts")
    marked = spark.sparkContext.broadcast(_repeated_anchors(texts.select("text")))
    columns = f"first_id {kind}, text_id long, place int, low int, high int, anchor long, around long, left long, right long"
    places = stored(texts.mapInArrow(_candidates(marked), columns), "repeat-places")

    # of equal surroundings all but the first place are repeats throughout
    order = F.struct("first_id", "text_id", "place", "low", "high")
    heads = stored(places.groupBy("anchor", "around").agg(F.min(order).alias("head"), F.min("left").alias("left"), F.min("right").alias("right"), F.count("*").alias("n")), "repeat-heads")
    several = heads.where("n > 1").select("anchor", "around", "head")
    later = places.drop("left", "right").join(several, ["anchor", "around"]).where(order > F.col("head"))
    spans = stored(later.groupBy("text_id").agg(F.collect_list("low").alias("begins"), F.collect_list(F.col("high") + LENGTH).alias("ends")), "repeat-spans")

    # surroundings that differ may still share windows, on the side where the bytes next to the anchor repeat
    sides = [(-_REACH, -_SIDE, "left"), (1 - _SIDE, 0, "right")]
    sides = F.array(*(F.struct(F.lit(a).alias("from"), F.lit(b).alias("to"), F.col(c).alias("side")) for a, b, c in sides))
    sides = heads.select("head.*", F.inline(sides))
    span = F.struct(F.greatest("low", F.expr("place + from")).alias("low"), F.least("high", F.expr("place + to")).alias("high"))
    sides = sides.select("text_id", "from", "side", span.alias("range")).where("range.low <= range.high")
    several = sides.groupBy("from", "side").agg(F.count("*").alias("n")).where("n > 1")
    several = sides.join(several, ["from", "side"]).groupBy("text_id").agg(F.collect_list("range").alias("ranges"))
    unsure = texts.join(stored(several, "repeat-ranges"), "text_id").select("first_id", "text_id", "text", "ranges")
    windows = unsure.mapInArrow(_windows, f"first_id {kind}, text_id long, begin int, head long, tail long")
    equal = Window.partitionBy("head", "tail").orderBy("first_id", "text_id", "begin")
    single = windows.withColumn("n", F.row_number().over(equal)).where("n > 1")

    single = stored(single.groupBy("text_id").agg(F.collect_list("begin").alias("windows")), "repeat-windows")
    columns = f"id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    firsts = texts.join(spans, "text_id", "left").join(single, "text_id", "left")
    firsts = firsts.select(F.col("first_id").alias("id"), "text", "begins", "ends", "windows").mapInArrow(_remaining, columns)
    return firsts.union(_copies(source, texts.select("text_id", "first_id"))).withColumnRenamed("id", id_col)


def _copies(source: DataFrame, texts: DataFrame) -> DataFrame:
    """The rows whose text an earlier row has: nothing is left of them, unless they are too short to be removed."""
    size = F.octet_length("text").cast("long")
    rows = source.select("id", "text_id", size.alias("n_bytes"), F.when(size < LENGTH, F.col("text")).otherwise("").alias("kept"))
    rows = rows.groupBy("id", "text_id", "n_bytes", "kept").agg(F.count("*").alias("n")).join(texts, "text_id")
    rows = rows.withColumn("n", F.col("n") - F.col("id").eqNullSafe(F.col("first_id")).cast("int")).where("n > 0")
    removed = F.when(F.col("n_bytes") < LENGTH, 0).otherwise(F.col("n_bytes"))
    return rows.select(F.explode(F.sequence(F.lit(1), "n")), "*").select(
        "id", "n_bytes", removed.alias("n_removed"), (removed > 0).cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
        F.col("kept").cast("binary").alias("kept"),
    )


def _anchors(text: Text) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each anchor's place, the first and last window that it belongs to, and its hash.

    Places are counted over the whole column.
    """
    n = len(text.data) - ANCHOR + 1
    if n < _REACH + 1:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    starts = np.arange(n)
    hashes = span_hashes(text, starts, starts + ANCHOR)
    # the smallest hash of each window, the leftmost of equals: the place is in the low bits
    bits = np.uint64(int(n).bit_length())
    least = (hashes >> bits << bits) | starts.astype(np.uint64)
    size = 1
    while size * 2 <= _REACH + 1:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    rest = _REACH + 1 - size
    if rest:
        least = np.minimum(least[:-rest], least[rest:])
    place = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    inside = np.zeros(len(place), bool)
    whole = np.flatnonzero(np.diff(text.offsets) >= LENGTH)
    for a, b in zip(text.offsets[whole].tolist(), text.offsets[whole + 1].tolist(), strict=True):
        inside[a : b - LENGTH + 1] = True
    at = np.flatnonzero(inside)
    new = np.flatnonzero(np.diff(place[at], prepend=-1))
    last = np.concatenate([new[1:], [len(at)]])[: len(new)] - 1
    return place[at[new]], at[new], at[last], hashes[place[at[new]]]


def _repeated_anchors(texts: DataFrame) -> np.ndarray:
    """A bit table of the anchors that occur more than once."""
    repeated = texts.mapInArrow(_anchor_keys, "anchor long").groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    part = F.shiftrightunsigned("anchor", 64 - (TABLE_PARTS.bit_length() - 1)).cast("int").alias("part")
    parts = repeated.select(part, "anchor").groupBy("part").applyInArrow(_mark, "part int, bits binary")
    size = (1 << TABLE_BITS) // 8 // TABLE_PARTS
    table = np.zeros(size * TABLE_PARTS, np.uint8)
    for row in stored(parts, "repeated-anchors").toLocalIterator():
        table[row["part"] * size :][:size] = np.frombuffer(row["bits"], np.uint8)
    return table


def _mark(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    flags = np.zeros((1 << TABLE_BITS) // TABLE_PARTS, bool)
    for batch in batches:
        flags[_cell(batch.column("anchor").to_numpy().view(np.uint64)) % len(flags)] = True
    yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([np.packbits(flags).tobytes()])], ["part", "bits"])


def _cell(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def _anchor_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        column = batch.column("text")
        for at, to in slices(column, 1 << 19):
            hashes = _anchors(text_bytes(column.slice(at, to - at)))[3]
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64), pa.int64())], ["anchor"])


def _candidates(marked) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = marked.value
        for batch in batches:
            column, ids = batch.column("text"), batch.column("text_id").to_numpy()
            for at, to in slices(column, 1 << 19):
                text = text_bytes(column.slice(at, to - at))
                place, low, high, hashes = _anchors(text)
                cell = _cell(hashes)
                found = np.flatnonzero(table[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8) & 1)
                place, low, high, hashes = place[found], low[found], high[found], hashes[found]
                owner = np.searchsorted(text.offsets, place, "right") - 1
                base = text.offsets[owner]
                start, end = np.maximum(place - _REACH, base), np.minimum(place + LENGTH, text.offsets[owner + 1])
                around = mix(span_hashes(text, start, end) + (place - start).astype(np.uint64)) if len(place) else hashes
                left = span_hashes(text, np.maximum(place - _SIDE, base), place + ANCHOR)
                right = span_hashes(text, place, np.minimum(place + ANCHOR + _SIDE, text.offsets[owner + 1]))
                arrays = [
                    batch.column("first_id").take(pa.array(at + owner)), pa.array(ids[at + owner]), *(pa.array((x - base).astype(np.int32)) for x in (place, low, high)),
                    *(pa.array(x.view(np.int64)) for x in (hashes, around, left, right)),
                ]
                yield pa.RecordBatch.from_arrays(arrays, ["first_id", "text_id", "place", "low", "high", "anchor", "around", "left", "right"])

    return run


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows in the ranges of each text, with the hashes of their first and last bytes."""
    for batch in batches:
        column, lists = batch.column("text"), batch.column("ranges")
        for at, to in slices(column, 1 << 19):
            text, part = text_bytes(column.slice(at, to - at)), lists.slice(at, to - at)
            owner = np.repeat(np.arange(to - at), part.value_lengths().to_numpy())
            low, high = (x.to_numpy().astype(np.int64) for x in part.flatten().flatten())
            count = high - low + 1
            row = np.repeat(owner, count)
            begin = np.repeat(low - np.cumsum(count) + count, count) + np.arange(len(row))
            place = text.offsets[row] + begin
            head, tail = span_hashes(text, place, place + HALF), span_hashes(text, place + LENGTH - HALF, place + LENGTH)
            arrays = [batch.column(c).take(pa.array(at + row)) for c in ("first_id", "text_id")]
            arrays += [pa.array(begin.astype(np.int32)), pa.array(head.view(np.int64)), pa.array(tail.view(np.int64))]
            yield pa.RecordBatch.from_arrays(arrays, ["first_id", "text_id", "begin", "head", "tail"])


def _remaining(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without the bytes from its ``begins`` to its ``ends``, and without its ``windows``."""
    for batch in batches:
        for at, to in slices(batch.column("text")):
            part = batch.slice(at, to - at)
            text = text_bytes(part.column("text"))
            # how many of the repeats begin at each byte, less those that end there
            change = np.zeros(len(text.data) + 1, np.int64)
            for name, step, shift in (("begins", 1, 0), ("ends", -1, 0), ("windows", 1, 0), ("windows", -1, LENGTH)):
                lists = part.column(name)
                base = np.repeat(text.offsets[:-1], lists.value_lengths().fill_null(0).to_numpy())
                change += step * np.bincount(base + lists.flatten().to_numpy() + shift, minlength=len(change))
            gone = np.cumsum(change[:-1]) > 0
            first = gone & ~np.concatenate([[False], gone])[:-1]
            begin = text.offsets[text.offsets < len(gone)]
            first[begin] = gone[begin]
            removed, spans = (np.concatenate([[0], np.cumsum(x)])[text.offsets] for x in (gone, first))
            data, ends = text.data[~gone].tobytes(), (text.offsets - removed).astype(np.int32)
            kept = pa.Array.from_buffers(pa.binary(), to - at, [None, pa.py_buffer(ends), pa.py_buffer(data)])
            hashes = [hashlib.sha256(data[a:b]).hexdigest() for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
            arrays = [part.column("id"), *(pa.array(np.diff(x)) for x in (text.offsets, removed, spans)), pa.array(hashes, pa.string()), kept]
            yield pa.RecordBatch.from_arrays(arrays, ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])
