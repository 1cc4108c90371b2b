"""Mixing a corpus to target weights by iterative proportional fitting.

Tokens are summed per combination of source, language and topic. Fitting then rakes these
sums until each dimension's marginals meet their targets, and the ratio of fitted to present
tokens is the probability with which documents of the combination are sampled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rallypoint.llm.stored import text_session
from rallypoint.llm.words import Words, mix, slices, text_bytes, words

TOPICS = 8
#: Words of at least this many bytes carry the topic; shorter ones are mostly function words.
TOPIC_WORD = 7
OTHER = "(other)"
ROUNDS, TOLERANCE = 200, 1e-6

Targets = dict[str, dict[str, float]]


def mix_corpus(documents: DataFrame, targets: Targets, keep: float, id_col: str = "doc_id", text_col: str = "text", seed: int = 0) -> DataFrame:
    """A sample of the documents whose token weights meet ``targets``, with all their columns."""
    return sampling(documents, targets, keep, id_col, text_col, seed).where("_sampled").select(documents.columns)


def sampling(documents: DataFrame, targets: Targets, keep: float, id_col: str = "doc_id", text_col: str = "text", seed: int = 0) -> DataFrame:
    """Every document with ``_tokens``, its sampling ``_probability`` and whether it is ``_sampled``.

    ``targets`` maps a column, or ``topic`` for a topic found in the text, to weights of its
    values. Values without a weight share what is left in their present proportions (nothing is
    left where the weights sum to 1 or more); weights of absent values go to the others in
    proportion. About ``keep`` of all tokens are sampled. No document is taken twice, so a
    combination gives at most all of its tokens, and a target beyond that is met as far as
    they reach. A null value counts as a value of its own without a weight. Tokens are
    estimated as a quarter of the text's bytes, one at least. A document's draw depends on
    its id, its text and ``seed`` only.
    """
    text_session(documents)
    cells = [f"_cell_{k}" for k in range(len(targets))]
    marked = documents.withColumn("_tokens", F.coalesce(F.octet_length(text_col) / 4, F.lit(0.0)) + 1)
    for cell, (column, weights) in zip(cells, targets.items(), strict=True):
        value = topic(F.col(text_col)) if column == "topic" else F.col(column).cast("string")
        marked = marked.withColumn(cell, F.when(value.isin(*weights), value).otherwise(OTHER))
    # at most one row for each combination of the values that ``targets`` names
    sums = marked.groupBy(cells).agg(F.sum("_tokens").alias("tokens")).toPandas()
    rates = fit_rates(sums["tokens"].to_numpy(), [sums[c].to_numpy(str) for c in cells], list(targets.values()), keep)
    spark = documents.sparkSession
    rows = [(*map(str, cell), float(rate)) for cell, rate in zip(sums[cells].itertuples(index=False), rates, strict=True)]
    table = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cells) + ", _probability double")
    draw = (F.xxhash64(F.col(id_col), F.col(text_col), F.lit(seed)).bitwiseAND((1 << 52) - 1)) / float(1 << 52)
    return marked.join(F.broadcast(table), cells).withColumn("_sampled", draw < F.col("_probability")).drop(*cells)


def fit_rates(tokens: np.ndarray, values: list[np.ndarray], targets: list[dict[str, float]], keep: float) -> np.ndarray:
    """The share of each cell's tokens to sample, so that the samples' marginals meet ``targets``."""
    total = tokens.sum()
    if not total:
        return np.ones(len(tokens))
    wanted = []
    for value, weights in zip(values, targets, strict=True):
        names, index = np.unique(value, return_inverse=True)
        share = np.array([weights.get(n, 0.0) for n in names])
        if OTHER in names:
            share[names == OTHER] = max(0.0, 1 - sum(weights.values()))
        wanted.append((index, share / share.sum() * keep * total if share.sum() else np.bincount(index, tokens) * keep))
    fitted = tokens * keep
    for _ in range(ROUNDS):
        before = fitted
        for index, share in wanted:
            now = np.bincount(index, fitted, len(share))
            fitted = np.minimum(fitted * np.divide(share, now, out=np.zeros_like(share), where=now > 0)[index], tokens)
        if np.abs(fitted - before).max() <= TOLERANCE * total:
            break
    return fitted / tokens


@F.arrow_udf(StringType())
def topic(text: pa.Array) -> pa.Array:
    """One of ``TOPICS`` topics: the signs of random projections of the text's longer words."""
    parts = [_topics(text.slice(at, to - at)) for at, to in slices(text, 1 << 18)]
    return pa.array(np.char.add("t", np.concatenate(parts).astype(str)) if parts else [], pa.string())


def _topics(column: pa.Array) -> np.ndarray:
    found: Words = words(text_bytes(column))
    long = found.ends - found.starts >= TOPIC_WORD
    text = np.repeat(np.arange(len(column)), np.diff(found.first))[long]
    bits = mix(found.hashes[long], 0x70)
    sides = [np.bincount(text, (bits >> np.uint64(k) & np.uint64(1)).astype(np.int64) * 2 - 1, len(column)) > 0 for k in range(TOPICS.bit_length() - 1)]
    return sum(side.astype(np.int64) << k for k, side in enumerate(sides))
