"""Short codes for vectors: each part of a vector is replaced by the nearest entry of a codebook."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallypoint.llm.stored import stored, text_session

PARTS, ENTRIES, ROUNDS = 8, 16, 6
#: Whole numbers that stand for a difference of 1; components beyond 16384 count as 16384.
SCALE, LARGEST = 4096, 1 << 26
#: Fixed points of each part position from which all distances are known.
PIVOTS = 4


class Codebooks(NamedTuple):
    """Whole-number entries by part position, entry and component, and their distances to the pivots."""

    entries: np.ndarray
    pivots: np.ndarray

    def distances(self) -> np.ndarray:
        return np.sqrt(_squares(self.entries[:, :, None] - self.pivots[:, None]))


def compress_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = PARTS,
                     entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """The codes of all vectors, and the codebooks (part position, entry, component).

    Components become whole numbers, floor(4096 * x). Each of ``parts`` equal parts of the
    vectors has a codebook, which starts as that part of the ``entries`` smallest ids. In each
    round every part goes to its nearest entry, of equally near ones to the first, and an entry
    becomes the mean of its parts, rounded down; an entry without parts stays. Returns the input
    columns but the vector, with ``codes`` (the entry of each part) and ``error`` (the squared
    distances to these entries, summed); input columns of these names go. Vectors that are null or hold a null or a value that is
    not finite are left out. Shorter vectors count as ending in zeros.
    """
    text_session(vectors)
    x = F.transform(vector_col, lambda v: F.least(F.greatest(F.floor(v.cast("double") * SCALE), F.lit(-LARGEST)), F.lit(LARGEST)).cast("int"))
    finite = F.forall(vector_col, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    others = [F.col(c) for c in vectors.columns if c not in (vector_col, "codes", "error")]
    usable = vectors.where(F.col(vector_col).isNotNull() & finite).select(F.struct(*others).alias("row"), F.col(id_col).alias("id"), x.alias("x"))
    length = usable.agg(F.max(F.size("x"))).first()[0] or 0
    width = max(1, -(-length // parts))
    first = usable.orderBy("id", "x").limit(entries).select("x").toArrow()["x"].combine_chunks()
    start = _matrix(first, parts, width).transpose(1, 0, 2)
    books = Codebooks(start, _spread(start))
    known = stored(usable.mapInArrow(_with_distances(books, width), "row struct<" + ", ".join(
        f"`{f.name}`: {f.dataType.simpleString()}" for f in vectors.select(*others).schema) + ">, x array<int>, far array<float>"), "vector-parts")
    for _ in range(rounds):
        books = _moved(known.select("x", "far"), books)
    coded = known.mapInArrow(_coded(books), known.select("row").withColumns({"codes": F.array(F.lit(0)), "error": F.lit(0).cast("long")}).schema)
    return coded.select("row.*", "codes", "error"), books.entries


def _squares(x: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", x, x)


def _matrix(column: pa.Array, parts: int, width: int) -> np.ndarray:
    """The vectors of a list column as whole numbers by vector, part and component."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(column), parts * width), np.int64)
    out[np.arange(parts * width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out.reshape(len(column), parts, width)


def _spread(start: np.ndarray) -> np.ndarray:
    """Up to ``PIVOTS`` entries of each part position, each as far as possible from those before it."""
    if not start.shape[1]:
        return start
    chosen = [start[:, 0]]
    for _ in range(min(PIVOTS, start.shape[1]) - 1):
        nearest = np.min([_squares(start - c[:, None]) for c in chosen], axis=0)
        chosen.append(start[np.arange(len(start)), nearest.argmax(axis=1)])
    return np.stack(chosen, axis=1)


def _lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    """The rows of a matrix as a list column."""
    ends = np.arange(len(values) + 1, dtype=np.int32) * np.int32(values.shape[1])
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel(), kind))


def _with_distances(books: Codebooks, width: int):
    """Adds each part's distances to the pivots, which hold for all rounds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch["x"], len(books.entries), width)
            far = np.sqrt(_squares(x[:, :, None] - books.pivots[None]))
            yield pa.RecordBatch.from_arrays(
                [batch["row"], _lists(x.reshape(len(x), -1), pa.int32()), _lists(far.reshape(len(x), -1).astype(np.float32), pa.float32())], ["row", "x", "far"])

    return run


def nearest_entries(batch: pa.RecordBatch, books: Codebooks) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each part's nearest entry and squared distance, and the parts themselves.

    By the triangle inequality, a part and an entry are at least as far apart as their distances
    to any pivot differ. Entries are tried in the order of this bound, until it passes the best distance.
    """
    parts, entries, width = books.entries.shape
    x = _matrix(batch["x"], parts, width)
    far = batch["far"].flatten().to_numpy(zero_copy_only=False).reshape(len(x), parts, -1).astype(np.float64)
    from_pivots = books.distances()
    at, best = np.zeros((len(x), parts), np.int64), np.zeros((len(x), parts), np.int64)
    for part in range(parts):
        low = np.zeros((len(x), entries))
        for pivot in range(far.shape[2]):
            a, b = far[:, part, pivot, None], from_pivots[part, :, pivot]
            np.maximum(low, np.abs(a - b) - 1e-6 * (a + b), out=low)  # distances are stored in 24 bits
        order = np.argsort(low, axis=1, kind="stable")
        found, least = np.full(len(x), entries), np.full(len(x), np.iinfo(np.int64).max)
        rows = np.arange(len(x))
        for tried in range(entries):
            entry = order[rows, tried]
            near = low[rows, entry] <= np.sqrt(least[rows].astype(np.float64)) * (1 + 1e-9)
            rows, entry = rows[near], entry[near]
            if not len(rows):
                break
            square = _squares(x[rows, part] - books.entries[part, entry])
            better = (square < least[rows]) | (square == least[rows]) & (entry < found[rows])
            found[rows[better]], least[rows[better]] = entry[better], square[better]
        at[:, part], best[:, part] = found, least
    return at, best, x


def _moved(known: DataFrame, books: Codebooks) -> Codebooks:
    """The codebooks with each entry at the mean of its parts. A task returns one sum for each component of each entry."""
    parts, entries, width = books.entries.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            at, _, x = nearest_entries(batch, books)
            for part in range(parts):
                np.add.at(total[part], at[:, part], np.pad(x[:, part], ((0, 0), (0, 1)), constant_values=1))
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(place, pa.int64()), pa.array(total.ravel()[place])], ["place", "total"])

    rows = known.mapInArrow(sums, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    total = np.zeros(parts * entries * (width + 1), np.int64)
    total[rows["place"].to_numpy()] = rows["total"].to_numpy()
    total = total.reshape(parts, entries, width + 1)
    count = total[:, :, -1:]
    return books._replace(entries=np.where(count > 0, total[:, :, :-1] // np.maximum(count, 1), books.entries))


def _coded(books: Codebooks):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, best, _ = nearest_entries(batch, books)
            yield pa.RecordBatch.from_arrays([batch["row"], _lists(at, pa.int32()), pa.array(best.sum(axis=1))], ["row", "codes", "error"])

    return run
