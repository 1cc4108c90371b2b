"""How far the word use of each source is from that of the other sources of its language."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rallypoint.llm.stored import stored, text_session
from rallypoint.llm.words import Text, text_bytes, words

MIN_DOCS, TOP_TERMS = 10, 10
#: Sources of which every two are compared in one task.
BLOCK = 256
#: Counts of terms by source that a task compares, on average.
TASK_COUNTS = 1 << 18

SCALE = 1_000_000_000

# each byte as terms see it: letters in lower case, other ASCII as a space, the rest of UTF-8 as it is
_AS_TERM = np.arange(256, dtype=np.uint8)
_AS_TERM[:128] = 0x20
_AS_TERM[0x61:0x7B] = np.arange(0x61, 0x7B)
_AS_TERM[0x41:0x5B] = np.arange(0x61, 0x7B)


def source_divergence(documents: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                      min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """The distance of each source to every other source of its language, and the terms that mark it.

    A term is a run of ASCII letters and characters beyond ASCII; A to Z count as a to z. A
    language keeps the terms in at least ``min_docs`` of its documents. A source's share of a
    term is smoothed by two occurrences and scaled to whole numbers, and two shares p and q
    differ by (p - q)^2 / (p + q), rounded down. Returns ``lang``, ``source``, ``part``,
    ``item``, ``value`` and ``rank``: for part 'pair', ``item`` is another source and ``value``
    the sum of the differences over all kept terms; for part 'term', ``item`` is one of the
    ``top_terms`` terms that the source uses most beyond its language, and ``value`` its
    difference. Null texts, languages and sources count as empty ones. A source without kept
    terms is compared like any other, and a language without kept terms has only zeros.
    """
    text_session(documents)
    docs = documents.select(*(F.coalesce(F.col(c), F.lit("")).alias(name)
                              for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))))
    counts = stored(term_counts(docs, min_docs), "term-counts")
    groups = stored(_groups(docs, counts), "term-totals")
    parts = _pairs(counts, groups).unionByName(_terms(counts, groups, top_terms))
    place = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = parts.select("lang", "source", "part", "item", "value", F.row_number().over(place).alias("rank"))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top_terms))


def term_counts(docs: DataFrame, min_docs: int) -> DataFrame:
    """How often each source uses each kept term of its language: lang, source, term, n.

    Every document becomes a sparse vector of exact counts, and the vectors of a source are summed.
    The vocabulary of a language has no limit, so it stays a table: it is what is left of the sums.
    """
    vectors = docs.select("lang", "source", F.inline(F.arrow_udf(count_vectors, "array<struct<term: string, n: int>>")("text")))
    sums = vectors.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("docs"))
    in_lang = F.sum("docs").over(Window.partitionBy("lang", "term"))
    return sums.withColumn("docs", in_lang).where(F.col("docs") >= min_docs).drop("docs")


def count_vectors(text: pa.Array) -> pa.Array:
    """The distinct terms of each text, and how often it has them."""
    data, offsets = text_bytes(text)
    data = _AS_TERM[data]
    found = words(Text(data, offsets))
    ends = np.concatenate([[0], np.cumsum(found.ends - found.starts)]).astype(np.int32)
    terms = pa.StringArray.from_buffers(len(found.hashes), pa.py_buffer(ends), pa.py_buffer(data[data != 0x20])).dictionary_encode()
    known = max(1, len(terms.dictionary))
    cells, times = np.unique(np.repeat(np.arange(len(text)) * known, np.diff(found.first)) + terms.indices.to_numpy(), return_counts=True)
    entries = pa.StructArray.from_arrays([terms.dictionary.take(pa.array(cells % known)), pa.array(times, pa.int32())], ["term", "n"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(cells, np.arange(len(text) + 1) * known), pa.int32()), entries)


def _groups(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """Each source of each language: its number, its count of terms, and what its language has."""
    by_source = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    by_lang = counts.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count_distinct("term").alias("kept"))
    zero = {"total": 0, "lang_total": 0, "kept": 0}
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    return (docs.select("lang", "source").distinct().join(by_source, ["lang", "source"], "left").join(by_lang, "lang", "left")
            .fillna(zero).withColumn("number", number))


def _share(count: Column | str, total: str) -> Column:
    """The smoothed share of a term, in billionths; decimals keep any count exact."""
    wide = (F.lit(count) if isinstance(count, int) else F.col(count)).cast("decimal(18,0)") + 2
    return F.call_function("div", wide * SCALE, F.col(total).cast("decimal(18,0)") + 2 * F.col("kept")) + 1


def _terms(counts: DataFrame, groups: DataFrame, top_terms: int) -> DataFrame:
    in_lang = F.sum("n").over(Window.partitionBy("lang", "term"))
    rows = counts.withColumn("lang_n", in_lang).join(groups, ["lang", "source"])
    rows = rows.select("lang", "source", F.col("term").alias("item"), _share("n", "total").alias("p"), _share("lang_n", "lang_total").alias("q"))
    rows = rows.where("p > q").select("lang", "source", F.lit("term").alias("part"), "item", F.expr("(p - q) * (p - q) div (p + q)").alias("value"))
    place = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.withColumn("_place", F.row_number().over(place)).where(F.col("_place") <= top_terms).drop("_place")


def _pairs(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """The summed differences of every two sources of a language.

    Sources are dealt out in blocks, and terms in buckets by their hash. A task has the counts of two
    blocks in one bucket and returns one sum for every two sources, whatever the number of terms.
    """
    # only a language with kept terms has shares; the others differ nowhere
    sized = groups.withColumn("p", F.when(F.col("kept") > 0, _share(0, "total")).otherwise(1))
    buckets = counts.count() // TASK_COUNTS + 1
    block = F.floor(F.col("number") / BLOCK).cast("int")
    blocks = sized.groupBy("lang").agg((F.max(block) + 1).alias("blocks"))
    used = counts.join(sized.drop("p"), ["lang", "source"]).select(
        "lang", "number", "term", _share("n", "total").alias("p"), F.lit(0).cast("long").alias("kept"), F.expr(f"pmod(xxhash64(term), {buckets})").alias("bucket"))
    # a source takes part in every bucket; the terms that a language has count once, in the first
    unused = sized.select("lang", "number", F.lit(None).cast("string").alias("term"), "p", "kept", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))).alias("bucket"))
    unused = unused.withColumn("kept", F.when(F.col("bucket") == 0, F.col("kept")).otherwise(0))
    rows = used.unionByName(unused).join(blocks, "lang").withColumn("own", block)
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    rows = rows.select("*", other.alias("other")).select(
        "lang", "bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "number", "term", "p", "kept")
    sums = (rows.groupBy("lang", "bucket", "low", "high").applyInPandas(_block_sums(BLOCK), "lang string, number int, other int, value long")
            .groupBy("lang", "number", "other").agg(F.sum("value").alias("value")))
    names = groups.select("lang", "number", "source")
    return sums.join(names, ["lang", "number"]).join(names.select("lang", F.col("number").alias("other"), F.col("source").alias("item")), ["lang", "other"]).select(
        "lang", "source", F.lit("pair").alias("part"), "item", "value")


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _block_sums(size: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """The summed differences of each source of block ``low`` to each of block ``high``, over one bucket.

    ``size`` is the number of sources in a block.

    Most terms are absent from most sources. So each pair starts from two absent terms, each term in
    use corrects its source's pairs once for all sources without it, and only terms that both
    sources use are looked at in pairs.
    """

    def sums_of(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        lang, _, low, high = key
        absent = rows[rows.term.isna()].sort_values("number")
        used = rows[rows.term.notna()]
        term = pd.factorize(used.term)[0]
        sides = []
        for block in (low, high):
            own = (absent.number // size == block).to_numpy()
            here = (used.number // size == block).to_numpy()
            order = np.argsort(term[here], kind="stable")
            sides.append((absent.number.to_numpy()[own], absent.p.to_numpy()[own], term[here][order],
                          used.number.to_numpy()[here][order] - block * size, used.p.to_numpy()[here][order]))
        (a, a0, a_term, a_at, a_p), (b, b0, b_term, b_at, b_p) = sides
        base = difference(a0[:, None], b0[None, :])
        sums = base * int(absent.kept.max())
        for at, p, own0, others0, into, start in ((a_at, a_p, a0, b0, sums, base), (b_at, b_p, b0, a0, sums.T, base.T)):
            shares, times = np.unique(np.stack([at, p]), axis=1, return_counts=True)
            for i in range(0, len(times), 4096):
                at_, p_ = shares[:, i : i + 4096]
                np.add.at(into, at_, (difference(p_[:, None], others0[None, :]) - start[at_]) * times[i : i + 4096, None])
        first, last = np.searchsorted(b_term, a_term), np.searchsorted(b_term, a_term, "right")
        ends = np.cumsum(last - first)
        for i, j in _runs(ends, 1 << 20):
            times = (last - first)[i:j]
            left = np.repeat(np.arange(i, j), times)
            right = np.arange(len(left)) + np.repeat(first[i:j] - np.concatenate([[0], np.cumsum(times)[:-1]]), times)
            x, y, p, q = a_at[left], b_at[right], a_p[left], b_p[right]
            np.add.at(sums, (x, y), difference(p, q) - difference(p, b0[y]) - difference(a0[x], q) + base[x, y])
        out = pd.DataFrame({"number": np.repeat(a, len(b)), "other": np.tile(b, len(a)), "value": sums.ravel()})
        if low != high:
            out = pd.concat([out, out.rename(columns={"number": "other", "other": "number"})])
        out = out[out.number != out.other]
        return out.assign(lang=lang)[["lang", "number", "other", "value"]]

    return sums_of


def _runs(ends: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Ranges of entries with about ``size`` items each, from the running count of items."""
    marks = [0]
    while marks[-1] < len(ends):
        begin = ends[marks[-1] - 1] if marks[-1] else 0
        marks.append(max(marks[-1] + 1, int(np.searchsorted(ends, begin + size, "right"))))
    return list(zip(marks, marks[1:]))


SOURCE_DIVERGENCE_SQL = r"""
WITH d AS (SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
                  regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                     '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms FROM documents),
     t AS (SELECT id, lang, source, unnest(terms) AS term FROM d),
     v AS (SELECT lang, term, count(*) AS n FROM t GROUP BY ALL HAVING count(DISTINCT id) >= 10),
     l AS (SELECT lang, count(*) AS kept, sum(n) AS total FROM v GROUP BY ALL),
     c AS (SELECT lang, source, term, count(*) AS n FROM t SEMI JOIN v USING (lang, term) GROUP BY ALL),
     s AS (SELECT lang, source, sum(n) AS total FROM c GROUP BY ALL),
     g AS (SELECT DISTINCT d.lang, d.source, coalesce(s.total, 0) AS total FROM d LEFT JOIN s USING (lang, source)),
     p AS (SELECT g.lang, g.source, v.term, coalesce(c.n, 0) AS n,
                  1 + 1000000000::HUGEINT * (coalesce(c.n, 0) + 2) // (g.total + 2 * l.kept) AS p,
                  1 + 1000000000::HUGEINT * (v.n + 2) // (l.total + 2 * l.kept) AS q
           FROM g JOIN v USING (lang) JOIN l USING (lang) LEFT JOIN c ON c.lang = g.lang AND c.source = g.source AND c.term = v.term),
     r AS (SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(x.value, 0) AS value
           FROM g a JOIN g b ON a.lang = b.lang AND a.source <> b.source
           LEFT JOIN (SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
                      FROM p a JOIN p b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL) x
             ON x.lang = a.lang AND x.source = a.source AND x.item = b.source
           UNION ALL SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM p WHERE n > 0 AND p > q)
SELECT lang, source, part, item, CAST(value AS BIGINT) AS value, CAST(rank AS INTEGER) AS rank
FROM (SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank FROM r)
WHERE part = 'pair' OR rank <= 10
"""
