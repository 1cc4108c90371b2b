"""Quality rules for documents: fixed limits, then boosted trees over document statistics."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rallypoint.llm.boosting import Trees, fit_trees
from rallypoint.llm.stored import text_session
from rallypoint.llm.words import Text, mix, slices, span_hashes, text_bytes, windows, words

#: Labelled documents that the trees are fitted on at most, in the order of a hash of their id.
TRAINING_ROWS = 20_000
MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_bytes", "n_lines", "n_upper", "n_digits", "n_marks", "n_distinct_words"]
#: What the trees see of a document, and how the chance of good quality may move with it.
FEATURES = {
    "log_words": 0,
    "word_length": 0,
    "symbols": -1,
    "duplicate_lines": -1,
    "repeated_words": -1,
    "words_a_line": 0,
    "upper_case": -1,
    "digits": -1,
    "marks": 0,
    "distinct_words": 0,
}


def judge_quality(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Statistics and verdict of every document, one row per input row.

    ``labels`` has the id and ``quality`` (1 good, 0 bad) of some documents. Returns the id,
    the counts of ``COUNTS``, ``base_failed`` (under 50 words, or over half of the words in
    three-word windows that the text repeats), ``quality`` (the trees' chance of good quality)
    and ``kept``. A null text has no words and fails.
    """
    text_session(documents)
    trees = fit_quality(documents, labels, id_col, text_col)
    judged = documents.select(F.col(id_col), _statistics(trees)(F.col(text_col)).alias("s"))
    return judged.select(id_col, "s.*")


def keep_good(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that pass ``judge_quality``, with all their columns."""
    text_session(documents)
    return documents.where(_verdict(fit_quality(documents, labels, id_col, text_col))(F.col(text_col)))


def fit_quality(documents: DataFrame, labels: DataFrame, id_col: str, text_col: str) -> Trees:
    """Trees fitted on the statistics of up to ``TRAINING_ROWS`` labelled documents."""
    marked = labels.select(F.col(id_col).alias("_id"), F.col("quality").alias("_quality")).where("_quality IS NOT NULL")
    marked = marked.orderBy(F.xxhash64("_id"), "_id").limit(TRAINING_ROWS)
    rows = documents.join(marked, F.col(id_col) == F.col("_id")).select("_quality", _statistics(None)(F.col(text_col)).alias("s"))
    table = rows.where("NOT s.base_failed").select("_quality", *(f"s.{c}" for c in COUNTS)).toArrow()
    counts = {c: table[c].to_numpy().astype(np.float64) for c in COUNTS}
    return fit_trees(_features(counts), table["_quality"].to_numpy() > 0, list(FEATURES.values()))


def _statistics(trees: Trees | None) -> Callable[[Column], Column]:
    fields = ", ".join(f"{c}: bigint" for c in COUNTS)

    @F.arrow_udf(f"struct<{fields}, base_failed: boolean, quality: double, kept: boolean>")
    def statistics(text: pa.Array) -> pa.Array:
        counts, failed, quality, kept = _judge(text, trees)
        arrays = [pa.array(counts[c], pa.int64()) for c in COUNTS] + [pa.array(failed), pa.array(quality), pa.array(kept)]
        return pa.StructArray.from_arrays(arrays, [*COUNTS, "base_failed", "quality", "kept"])

    return statistics.asNondeterministic()


def _verdict(trees: Trees) -> Callable[[Column], Column]:
    @F.arrow_udf("boolean")
    def verdict(text: pa.Array) -> pa.Array:
        return pa.array(_judge(text, trees)[3])

    return verdict


def _judge(column: pa.Array, trees: Trees | None) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    parts = [text_counts(column.slice(at, to - at)) for at, to in slices(column, 1 << 18)]
    counts = {c: np.concatenate([p[c] for p in parts] or [np.zeros(0, np.int64)]) for c in COUNTS}
    failed = (counts["n_words"] < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"])
    quality = trees.chance(_features(counts)) if trees else np.ones(len(failed))
    return counts, failed, quality, ~failed & (quality >= 0.5)


def _features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """The columns of ``FEATURES``, in their order."""
    n = np.maximum(counts["n_words"], 1)
    size = np.maximum(counts["n_bytes"], 1)
    return np.column_stack([
        np.log1p(counts["n_words"]), counts["word_chars"] / n, counts["n_symbols"] / n, counts["n_dup_lines"] / np.maximum(counts["n_lines"], 1),
        counts["n_repeat_words"] / n, n / np.maximum(counts["n_lines"], 1), counts["n_upper"] / size, counts["n_digits"] / size,
        counts["n_marks"] / n, counts["n_distinct_words"] / n,
    ])


def text_counts(column: pa.Array) -> dict[str, np.ndarray]:
    """The counts of ``COUNTS`` for each text of a column."""
    text = text_bytes(column)
    data, offsets = text
    found = words(text)
    n_words = np.diff(found.first)

    def count(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(flags), offsets))

    space = (data == 0x20) | (data - np.uint8(0x09) <= 4)
    symbols = np.zeros(256, bool)
    symbols[list(b"#*$%&|<>")] = True
    marks = np.zeros(256, bool)
    marks[list(b".,;:!?")] = True
    size = np.diff(offsets)
    lines, line_text = _lines_with_words(text, found)
    repeated, distinct = _repeats(found)
    return {
        "n_words": n_words,
        # every byte outside white space is in a word; continuation bytes begin no code point
        "word_chars": size - count(space) - count(data & 0xC0 == 0x80),
        "n_symbols": count(symbols[data]),
        "n_dup_lines": np.bincount(line_text, minlength=len(size)) - _distinct(lines, line_text, len(size)),
        "n_repeat_words": repeated,
        "n_bytes": size,
        "n_lines": np.bincount(line_text, minlength=len(size)),
        "n_upper": count(data - np.uint8(0x41) < 26),
        "n_digits": count(data - np.uint8(0x30) < 10),
        "n_marks": count(marks[data]),
        "n_distinct_words": distinct,
    }


def _lines_with_words(text: Text, found) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lines that have a word, and the text each is in."""
    breaks = np.flatnonzero(text.data == 0x0A)
    starts = np.sort(np.concatenate([text.offsets[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([text.offsets[1:], breaks]))
    full = np.searchsorted(found.starts, ends) > np.searchsorted(found.starts, starts)
    starts, ends = starts[full], ends[full]
    return span_hashes(text, starts, ends), np.searchsorted(text.offsets, starts, "right") - 1


def _keys(hashes: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """The text's number in the upper bits, as much of the hash as fits in the rest."""
    bits = np.uint64(max(1, int(texts).bit_length()))
    return (text.astype(np.uint64) << (np.uint64(64) - bits)) | (hashes >> bits)


def _distinct(hashes: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """How many different hashes each text has."""
    keys = np.sort(_keys(mix(hashes), text, texts))
    new = np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)]
    bits = np.uint64(64 - max(1, int(texts).bit_length()))
    return np.bincount((keys[new] >> bits).astype(np.int64), minlength=texts)


def _repeats(found) -> tuple[np.ndarray, np.ndarray]:
    """For each text: words in repeated three-word windows, and different words."""
    texts = len(found.first) - 1
    text = np.repeat(np.arange(texts), np.diff(found.first))
    hashes, at = windows(found, 3)
    keys = _keys(hashes, text[at], texts)
    order = np.argsort(keys)
    keys = keys[order]
    equal = keys[1:] == keys[:-1]
    twice = at[order[np.concatenate([equal, [False]]) | np.concatenate([[False], equal])]] if len(at) else at
    inside = np.zeros(len(found.hashes), bool)
    for k in range(3):
        inside[twice + k] = True
    return np.bincount(text[inside], minlength=texts), _distinct(found.hashes, text, texts)
