"""Data-quality checks on normalised feed rows, before anything is merged.

Parquet tables enforce no keys, NOT NULL or lengths, so these jobs report what a
strict relational store would reject: a required value missing after the defaults,
a value of the wrong JSON type or one that cannot be converted, text longer than its
column, and references that name no known parent. Each violation row locates the
item by document and path, so a loader can reject whole documents.
"""

from __future__ import annotations

from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rallypoint.functions import feedjson as J
from rallypoint.operators.feeds import ROWS, SPECS
from rallypoint.schemas import TABLES

# the key, or the one required column that has no default, of each entity kind
REQUIRED = {"categories": ("category_id",), "competitions": ("competition_id",),
            "complexes": ("complex_id",), "venues": ("venue_id",),
            "competitors": ("competitor_id",), "competitor_rankings": ("rank_pos",)}


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _explode_hits(rows: DataFrame, hits: list[Column], cols: list[str]) -> DataFrame:
    """One row per non-null struct of ``hits``; exploding (not filtering) keeps the
    optimizer from inlining the normaliser's expressions into a pushed-down predicate."""
    return rows.select(*cols, F.explode(F.array_compact(F.array(*hits))).alias("_hit")).select(
        *cols, "_hit.*")


@cache
def _required_hits(table: str) -> list[Column]:
    return [F.when(F.col(c).isNull() & (F.col(f"{c}__kind").isin(J.ABSENT, J.NULL)
                                        | ((F.col(f"{c}__kind") == J.STRING) & (F.col(f"{c}__raw") == ""))),
                   F.struct(F.lit(c).alias("column_name"), F.lit("required").alias("rule"),
                            F.col(f"{c}__raw").alias("value")))
            for c in REQUIRED[table]]


@cache
def _conform_hits(table: str) -> list[Column]:
    spec = TABLES[table]
    hits = []
    for field in SPECS[table]:
        c = field.column
        rule = F.when(F.col(f"{c}__bad"), F.lit("type"))
        if field.type == "text" and c in spec.lengths:
            rule = rule.when(F.char_length(c) > spec.lengths[c], F.lit("length"))
        hits.append(F.when(rule.isNotNull(), F.struct(F.lit(c).alias("column_name"), rule.alias("rule"),
                                                      F.coalesce(f"{c}__raw", F.col(c).cast("string")).alias("value"))))
    return hits


def required_violations(rows: DataFrame, table: str) -> DataFrame:
    """Rows whose required column is null because the chosen value was absent, JSON null or empty text."""
    return _explode_hits(rows, _required_hits(table), ["document_id", "path"]).select(
        F.lit(table).alias("table_name"), "document_id", "path", "column_name", "rule")


def conform_violations(rows: DataFrame, table: str) -> DataFrame:
    """Values of the wrong type or unconvertible ('type'), or text over its limit ('length')."""
    return _explode_hits(rows, _conform_hits(table), ["document_id", "path"]).select(
        F.lit(table).alias("table_name"), "document_id", "path", "column_name", "rule")


def violations(rows: DataFrame, table: str) -> DataFrame:
    """Required, type and length violations of one entity kind, with the offending value."""
    return _explode_hits(rows, _required_hits(table) + _conform_hits(table),
                         ["document_id", "path"]).withColumn("table_name", F.lit(table))


def check_required_columns(docs: DataFrame) -> DataFrame:
    return _union([required_violations(ROWS[t](docs), t) for t in ROWS])


def conform_types_and_lengths(docs: DataFrame) -> DataFrame:
    return _union([conform_violations(ROWS[t](docs), t) for t in ROWS])


# child table, column, parent entity kind, parent key
FEED_REFERENCES = (
    ("competitions", "category_id", "categories", "category_id"),
    ("competitions", "parent_id", "competitions", "competition_id"),
    ("venues", "complex_id", "complexes", "complex_id"),
    ("competitor_rankings", "competitor_id", "competitors", "competitor_id"),
)


def reference_values(rows: DataFrame, column: str) -> DataFrame:
    """(document_id, path, value) of the non-null references in ``column``."""
    hit = F.when(F.col(column).isNotNull(), F.struct(F.col(column).alias("value")))
    return _explode_hits(rows, [hit], ["document_id", "path"])


def key_values(rows: DataFrame, key: str) -> DataFrame:
    hit = F.when(F.col(key).isNotNull(), F.struct(F.col(key).alias("_known")))
    return rows.select(F.explode(F.array_compact(F.array(hit))).alias("_hit")).select("_hit.*")


def reference_violations(rows: dict[str, DataFrame], stored: dict[str, DataFrame],
                         relations=FEED_REFERENCES) -> DataFrame:
    """Feed rows whose non-null reference matches no stored id and no id anywhere in the batch.

    Checking against the whole batch as a set lets a child come before its parent.
    """
    parts = []
    for child, column, parent, key in relations:
        known = (stored[parent].select(F.col(key).alias("_known"))
                 .unionByName(key_values(rows[parent], key)).distinct())
        refs = reference_values(rows[child], column)
        missing = refs.join(known, refs["value"] == known["_known"], "left_anti")
        parts.append(missing.select(F.lit(child).alias("table_name"), "document_id", "path",
                                    F.lit(column).alias("column_name"), "value"))
    return _union(parts)


def feed_key_usage(docs: DataFrame) -> DataFrame:
    """Per feed field with alternatives: how many rows took their value from each key or the default."""
    parts = []
    for table, spec in SPECS.items():
        fields = [f for f in spec if f.has_alternatives]
        pairs = F.array(*[F.struct(F.lit(f.column).alias("field"), F.col(f"{f.column}__src").alias("source"))
                          for f in fields])
        parts.append(ROWS[table](docs).select(F.lit(table).alias("table_name"),
                                              F.explode(pairs).alias("_p")).select("table_name", "_p.*"))
    return _union(parts).groupBy("table_name", "field", "source").agg(F.count(F.lit(1)).alias("rows"))


def feed_violation_summary(docs: DataFrame) -> DataFrame:
    """Per table, rule and column: violations found in the feed and documents affected.

    A monitoring view of feed quality: which entity kind breaks which rule how often,
    and how many documents a strict load would reject because of it.
    """
    parts = [violations(ROWS[t](docs), t) for t in ROWS]
    return _union(parts).groupBy("table_name", "rule", "column_name").agg(
        F.count(F.lit(1)).alias("violations"), F.count_distinct("document_id").alias("documents"))
