"""Language identification of web pages by Bayesian fusion of four kinds of evidence.

The likelihood of the text comes from byte trigrams. The language that the markup declares and
the one that the address suggests count by how often they agree with the text over all
pages. The prior is the host's mix of languages, smoothed by its domain's, which is smoothed
by that of all pages; a page is left out of its own prior.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rallypoint.llm.stored import stored, text_session
from rallypoint.llm.words import mix, slices, text_bytes

#: Texts with a known language that the trigram model is fitted on at most.
TRAINING_ROWS = 5_000
CELLS = 1 << 16
#: Trigrams of a text overlap and repeat, so a text counts as at most this many independent ones.
INDEPENDENT = 40
#: Pages that a domain's languages count for in a host's prior, and all pages' in a domain's.
SMOOTHING = 5.0
#: A declared or suggested language is right this often, until more than so many pages show how often it is.
TRUST, TRUSTED_PAGES = 0.9, 10


def identify_languages(pages: DataFrame, samples: DataFrame, id_col: str = "page_id") -> DataFrame:
    """The most likely language of every page, one row per input row.

    ``pages`` has ``url`` and ``html``, ``samples`` has ``text`` and ``lang``. Returns the id,
    ``lang``, its ``probability`` and the evidence: ``text_lang``, ``declared``, ``suffix`` and
    ``host`` (null where there is none). A page without text, declaration and address gets the
    language that is most common. Without samples ``lang`` is null.
    """
    text_session(pages)
    table, languages = fit_trigrams(samples)
    if not languages:
        return pages.select(id_col, *(F.lit(None).cast(t).alias(c) for c, t in _RESULT.items()))
    shared = pages.sparkSession.sparkContext.broadcast(table)
    visible = F.regexp_replace("html", r"(?is)<(script|style|head)\b.*?</\1>|<!--.*?-->|<[^>]*>|&#?\w+;", " ")
    host = F.lower(F.regexp_extract("url", r"^\w+://([^/:?#]+)", 1))
    seen = pages.select(
        id_col,
        F.when(host != "", host).alias("host"),
        _known(F.lower(F.regexp_extract("html", r"(?is)<html[^>]*?\slang\s*=\s*[\"']?([a-z]{2})", 1)), languages).alias("declared"),
        F.coalesce(
            _known(F.regexp_extract(host, r"\.([a-z]{2})$", 1), languages),
            _known(F.lower(F.regexp_extract("url", r"^\w+://[^/]+/([A-Za-z]{2})(?:[/?#-]|$)", 1)), languages),
        ).alias("suffix"),
        _likelihoods(shared)(visible).alias("text"),
    )
    seen = seen.withColumn("domain", F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1))
    seen = stored(seen.select("*", "text.likelihood", "text.chance").drop("text"), "page-evidence")
    trust = seen.agg(*(_agreement(c, languages).alias(c) for c in ("declared", "suffix"))).first()
    fused = _fuse(languages, trust["declared"], trust["suffix"])("likelihood", "prior", "declared", "suffix", "chance")
    judged = _priors(seen, len(languages)).withColumn("best", fused)
    return judged.select(id_col, "best.lang", "best.probability", "best.text_lang", "declared", "suffix", "host")


_RESULT = {"lang": "string", "probability": "double", "text_lang": "string", "declared": "string", "suffix": "string", "host": "string"}


def _known(value: Column, languages: list[str]) -> Column:
    return F.when(value.isin(languages), value)


def _normal(logs: np.ndarray) -> np.ndarray:
    """Probabilities from rows of logarithms."""
    parts = np.exp(logs - logs.max(1, keepdims=True))
    return parts / parts.sum(1, keepdims=True)


def _agreement(column: str, languages: list[str]) -> Column:
    """How much of the text's probability is on the language in ``column``, over all pages that have it."""
    names = F.array(*map(F.lit, languages))
    agree = F.get("chance", F.array_position(names, F.col(column)).cast("int") - 1)
    return (F.coalesce(F.sum(agree), F.lit(0.0)) + TRUST * TRUSTED_PAGES) / (F.count(column) + TRUSTED_PAGES)


def _fuse(languages: list[str], declared_trust: float, suffix_trust: float) -> Callable[..., Column]:
    """The language of the highest posterior: likelihood times prior times what each tag says."""
    names = np.array(languages)

    @F.arrow_udf("struct<lang: string, probability: double, text_lang: string>")
    def fuse(likelihood: pa.Array, prior: pa.Array, declared: pa.Array, suffix: pa.Array, chance: pa.Array) -> pa.Array:
        likelihood, prior, chance = (x.flatten().to_numpy().reshape(-1, len(names)) for x in (likelihood, prior, chance))
        logs = likelihood + np.log(prior)
        for tag, trust in ((declared, declared_trust), (suffix, suffix_trust)):
            tag = np.array(tag.fill_null("").to_pylist(), str).reshape(-1, 1)
            other = max((1 - trust) / max(1, len(names) - 1), 1e-6)
            logs += np.where(tag == "", 0, np.log(np.where(tag == names, trust, other)))
        posterior = _normal(logs)
        arrays = [pa.array(names[posterior.argmax(1)], pa.string()), pa.array(posterior.max(1)), pa.array(names[chance.argmax(1)], pa.string())]
        return pa.StructArray.from_arrays(arrays, ["lang", "probability", "text_lang"])

    return fuse.asNondeterministic()


def _priors(seen: DataFrame, n: int) -> DataFrame:
    """``seen`` with the smoothed prior of each page's host, the page itself not counted."""
    sums = [F.sum(F.get("chance", F.lit(i))).alias(f"s{i}") for i in range(n)]
    total = seen.agg(*sums, F.count("*").alias("n")).first()
    base = [((total[i] or 0) + 1) / (total["n"] + n) for i in range(n)]
    domains = seen.groupBy("domain").agg(F.array(*sums).alias("domain_sums"), F.count("*").alias("domain_n"))
    hosts = seen.groupBy("host").agg(F.array(*sums).alias("host_sums"), F.count("*").alias("host_n"))
    joined = seen.join(domains, "domain", "left").join(hosts, "host", "left")

    def prior(i: int) -> Column:
        own = F.get("chance", F.lit(i))
        # a page without a host is not counted anywhere but in the total
        domain = (F.coalesce(F.get("domain_sums", F.lit(i)) - own, F.lit(0.0)) + SMOOTHING * base[i]) / (F.coalesce(F.col("domain_n") - 1, F.lit(0)) + SMOOTHING)
        host = F.coalesce(F.get("host_sums", F.lit(i)) - own, F.lit(0.0)) + SMOOTHING * domain
        return F.greatest(host / (F.coalesce(F.col("host_n") - 1, F.lit(0)) + SMOOTHING), F.lit(1e-9))

    return joined.withColumn("prior", F.array(*map(prior, range(n))))


def fit_trigrams(samples: DataFrame) -> tuple[np.ndarray, list[str]]:
    """Log-likelihoods by hashed trigram and language, from a bounded sample, and the languages in order."""
    rows = samples.where("text IS NOT NULL AND lang IS NOT NULL").select("lang", "text").orderBy(F.xxhash64("text"), "lang").limit(TRAINING_ROWS)
    counts = rows.groupBy("lang").applyInArrow(_count, "lang string, cells binary").toPandas().sort_values("lang")
    table = np.array([np.frombuffer(c, np.int64) for c in counts["cells"]], np.float64).reshape(-1, CELLS) + 0.1
    return np.log(table / table.sum(1, keepdims=True)).astype(np.float32), counts["lang"].tolist()


def _count(table: pa.Table) -> pa.Table:
    cells = np.zeros(CELLS, np.int64)
    column = table["text"].combine_chunks()
    for at, to in slices(column):
        cells += np.bincount(_trigrams(column.slice(at, to - at))[0], minlength=CELLS)
    return pa.table({"lang": table["lang"].slice(0, 1), "cells": pa.array([cells.tobytes()], pa.binary())})


def _trigrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The cell of each byte trigram, and the text that it begins in."""
    data, offsets = text_bytes(column)
    data = np.where(data - np.uint8(0x41) < 26, data | 0x20, data).astype(np.uint64)
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    cells = (mix(data[:-2] | data[1:-1] << np.uint64(8) | data[2:] << np.uint64(16)) >> np.uint64(48)).astype(np.int64)
    text = np.repeat(np.arange(len(column)), np.diff(offsets))[:-2]
    inside = np.arange(len(cells)) + 3 <= offsets[1:][text]
    return cells[inside], text[inside]


def _likelihoods(shared) -> Callable[[Column], Column]:
    @F.arrow_udf("struct<likelihood: array<double>, chance: array<double>>")
    def likelihoods(text: pa.Array) -> pa.Array:
        table = shared.value
        out = np.zeros((len(text), len(table)))
        for at, to in slices(text):
            cells, owner = _trigrams(text.slice(at, to - at))
            n = np.bincount(owner, minlength=to - at)
            weight = np.minimum(1, INDEPENDENT / np.maximum(n, 1))
            for k, row in enumerate(table):
                out[at:to, k] = np.bincount(owner, row[cells], to - at) * weight
        ends = pa.array(np.arange(len(text) + 1, dtype=np.int32) * len(table))
        arrays = [pa.ListArray.from_arrays(ends, pa.array(x.ravel())) for x in (out, _normal(out))]
        return pa.StructArray.from_arrays(arrays, ["likelihood", "chance"])

    return likelihoods.asNondeterministic()
