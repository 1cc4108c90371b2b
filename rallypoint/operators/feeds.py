"""Feed documents to flat rows: parse, choose item lists, unnest, normalise.

One document is one row, so parsing and unnesting are narrow (no shuffle) and scale
with the number of documents. Finding documents delivered twice (copies share a
document_id) moves ids only. Each normalised row carries its document, its
``path`` inside the document (written with the keys actually used) and a load-order
key, so later steps can pick the last write per key without a driver-side loop.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rallypoint.functions import feedjson as J
from rallypoint.schemas import TABLES
from rallypoint.session import kept

DOC_COLUMNS = ["document_id", "request_id", "batch_id", "feed", "fetched_at"]

COMPETITIONS_FEED, COMPLEXES_FEED, RANKINGS_FEED = "competitions", "complexes", "doubles_rankings"

# envelope keys of each item list, in the order they are tried
LIST_KEYS = {
    "categories": ("categories", "category"),
    "competitions": ("competitions", "items"),
    "complexes": ("complexes", "items"),
    "rankings": ("rankings", "items"),
}
FEED_LISTS = {COMPETITIONS_FEED: ("categories", "competitions"), COMPLEXES_FEED: ("complexes",),
              RANKINGS_FEED: ("rankings",)}


def distinct_documents(feed_documents: DataFrame) -> DataFrame:
    """One row per document_id; repeated deliveries are identical copies.

    The repeated ids are found and written first. They are few, so the joins with them leave the
    documents where they are, and only the copies themselves are moved.
    """
    repeated = kept(feed_documents.groupBy("document_id").count().where("count > 1").select("document_id"), "repeated-documents")
    once = feed_documents.join(repeated, "document_id", "left_anti")
    copies = feed_documents.join(repeated, "document_id", "left_semi")
    return once.unionByName(copies.dropDuplicates(["document_id"]))


def parse_documents(feed_documents: DataFrame) -> DataFrame:
    """Decode each distinct document once: adds ``doc`` (variant), ``status`` and ``body_chars``.

    status: 'null' (no body), 'invalid' (not one JSON value: truncated, or followed by
    more text), 'not_object'
    (valid JSON of another kind) or 'ok'. A repeated key keeps its last value.
    """
    docs = distinct_documents(feed_documents)
    doc = J.parse_body(F.col("body"))
    starts_object = F.col("body").rlike(r"^[ \t\r\n]*\{")
    return docs.select(
        *DOC_COLUMNS, "body", doc.alias("doc"),
        F.when(F.col("body").isNull(), "null").when(doc.isNull(), "invalid")
        .when(~starts_object, "not_object").otherwise("ok").alias("status"),
        F.char_length("body").cast("bigint").alias("body_chars"))


def usable(parsed: DataFrame, feed: str | None = None) -> DataFrame:
    out = parsed.filter(F.col("status") == "ok")
    if feed is not None:
        out = out.filter(F.col("feed") == feed)
    return out.drop("body")


def feed_lists(parsed: DataFrame) -> DataFrame:
    """Per usable document and item list: the envelope key that supplied it and its length."""
    parts = []
    for feed, lists in FEED_LISTS.items():
        for name in lists:
            arr, src = J.first_nonempty_array(F.col("doc"), LIST_KEYS[name])
            parts.append(usable(parsed, feed).select(
                "document_id", "feed", F.lit(name).alias("list"), src.alias("source_key"),
                F.coalesce(F.size(arr), F.lit(0)).cast("int").alias("items")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _items(docs: DataFrame, list_name: str) -> DataFrame:
    """One row per object element of a document's chosen item list, with its path."""
    arr, src = J.first_nonempty_array(F.col("doc"), LIST_KEYS[list_name])
    # choose the list and its key once per document, before the explode
    chosen = docs.select(*DOC_COLUMNS, src.alias("_key"), arr.alias("_list"))
    exploded = chosen.select(*DOC_COLUMNS, "_key", F.posexplode("_list").alias("item_pos", "item"))
    return (exploded.filter(J.kind(F.col("item")) == J.OBJECT)
            .withColumn("path", F.format_string("$.%s[%d]", F.col("_key"), F.col("item_pos")))
            .drop("_key"))


def _children(items: DataFrame, key: str, outer: str) -> DataFrame:
    """Second-level unnest: object elements of each item's ``key`` array (not an array: none)."""
    exploded = items.select(
        *DOC_COLUMNS, F.col("item_pos").alias(outer), F.col("path").alias("_outer_path"),
        F.col("item").alias("_parent"),
        F.posexplode(J.array_at(F.col("item"), key)).alias("item_pos", "item"))
    return (exploded.filter(J.kind(F.col("item")) == J.OBJECT)
            .withColumn("path", F.format_string(f"%s.{key}[%d]", F.col("_outer_path"), F.col("item_pos")))
            .drop("_outer_path"))


def category_items(docs: DataFrame) -> DataFrame:
    return _items(usable(docs, COMPETITIONS_FEED), "categories")


def nested_competition_items(docs: DataFrame) -> DataFrame:
    return _children(category_items(docs), "competitions", "outer_pos")


def top_competition_items(docs: DataFrame) -> DataFrame:
    return _items(usable(docs, COMPETITIONS_FEED), "competitions")


def complex_items(docs: DataFrame) -> DataFrame:
    return _items(usable(docs, COMPLEXES_FEED), "complexes")


def venue_items(docs: DataFrame) -> DataFrame:
    return _children(complex_items(docs), "venues", "complex_pos")


def ranking_items(docs: DataFrame) -> DataFrame:
    return _items(usable(docs, RANKINGS_FEED), "rankings")


def explode_category_competitions(docs: DataFrame) -> DataFrame:
    """Competitions nested in categories: one row per nested object, with the category's id."""
    rows = nested_competition_items(docs)
    cat_id, comp_id = _field_value(F.col("_parent"), CATEGORY_SPEC[0]), _field_value(
        F.col("item"), COMPETITION_SPEC[0])
    return rows.select("document_id", F.col("outer_pos").cast("int").alias("category_pos"),
                       F.col("item_pos").cast("int").alias("item_pos"),
                       cat_id.alias("category_id"), comp_id.alias("competition_id"))


def explode_complex_venues(docs: DataFrame) -> DataFrame:
    """Venues nested in complexes, with the complex's id and the venue's own complex reference."""
    rows = venue_items(docs)
    return rows.select("document_id", F.col("complex_pos").cast("int").alias("complex_pos"),
                       F.col("item_pos").cast("int").alias("item_pos"),
                       _field_value(F.col("_parent"), COMPLEX_SPEC[0]).alias("complex_id"),
                       _field_value(F.col("item"), VENUE_SPEC[0]).alias("venue_id"),
                       _field_value(F.col("item"), VENUE_SPEC[6]).alias("venue_complex_id"))


def split_ranking_items(docs: DataFrame) -> DataFrame:
    """Every ranking item, whether it embeds a non-empty competitor object, and its competitor id."""
    rows = ranking_items(docs)
    return rows.select("document_id", F.col("item_pos").cast("int").alias("item_pos"),
                       J.is_nonempty_object(J.get(F.col("item"), "competitor")).alias("has_competitor"),
                       _field_value(F.col("item"), RANKING_SPEC[4]).alias("competitor_id"))


# ---------------------------------------------------------------- column specs

NO_DEFAULT = object()


@dataclass(frozen=True)
class Field:
    """One output column: operand key paths tried in order, a default, and a value type."""

    column: str
    operands: tuple[tuple[str, ...], ...]
    default: object = NO_DEFAULT
    type: str = "text"  # text, int or date

    @property
    def has_alternatives(self) -> bool:
        return len(self.operands) > 1 or self.default is not NO_DEFAULT


def _f(column, *operands, default=NO_DEFAULT, type="text"):
    return Field(column, tuple(tuple(o.split(".")) for o in operands), default, type)


CATEGORY_SPEC = (_f("category_id", "id"), _f("category_name", "name", "category_name", default=""))
COMPETITION_SPEC = (
    _f("competition_id", "id", "competition_id"),
    _f("competition_name", "name", "competition_name", default=""),
    _f("parent_id", "parent_id"),
    _f("type", "type", "competition_type", default=""),
    _f("gender", "gender", "gender_type", default=""),
    _f("category_id", "category_id", "category.id"),
)
COMPLEX_SPEC = (_f("complex_id", "id"), _f("complex_name", "name", "complex_name", default=""))
VENUE_SPEC = (
    _f("venue_id", "id"),
    _f("venue_name", "name", "venue_name", default=""),
    _f("city_name", "city.name", "city_name", default=""),
    _f("country_name", "country.name", "country_name", default=""),
    _f("country_code", "country.code", "country_code", default="UNK"),
    _f("timezone", "timezone", "tz", default=""),
    _f("complex_id", "complex_id", "complex.id"),
)
# the abbreviation's default is the first 10 characters of the raw name (never full_name)
NAME_PREFIX = "name-prefix"
COMPETITOR_SPEC = (
    _f("competitor_id", "id"),
    _f("name", "name", "full_name", default=""),
    _f("country", "country.name", "country_name", default=""),
    _f("country_code", "country.code", "country_code", default="UNK"),
    _f("abbreviation", "abbreviation", "abbr", default=NAME_PREFIX),
)
RANKING_SPEC = (
    _f("rank_pos", "rank", type="int"),
    _f("movement", "movement", default=0, type="int"),
    _f("points", "points", default=0, type="int"),
    _f("competitions_played", "competitions_played", "competitions", default=0, type="int"),
    _f("competitor_id", "competitor.id", "competitor_id"),
    _f("ranking_date", "ranking_date", default=None, type="date"),
)

SPECS = {"categories": CATEGORY_SPEC, "competitions": COMPETITION_SPEC, "complexes": COMPLEX_SPEC,
         "venues": VENUE_SPEC, "competitors": COMPETITOR_SPEC, "competitor_rankings": RANKING_SPEC}


def _choose(item: Column, field: Field) -> tuple[Column, Column, Column]:
    """(chosen operand variant or null, source label, uses-default flag) of a fallback chain."""
    ops = [J.get(item, *p) for p in field.operands]
    labels = [".".join(p) for p in field.operands]
    if not field.has_alternatives:
        return ops[0], F.lit(labels[0]), F.lit(False)
    has_default = field.default is not NO_DEFAULT
    chosen = F.lit(None) if has_default else ops[-1]
    source = F.lit("default") if has_default else F.lit(labels[-1])
    for op, label in reversed(list(zip(ops, labels))):
        t = J.truthy(op, J.kind(op))
        chosen = F.when(t, op).otherwise(chosen)
        source = F.when(t, F.lit(label)).otherwise(source)
    return chosen, source, source == F.lit("default")


def _default_value(item: Column, field: Field) -> Column:
    if field.default == NAME_PREFIX:
        name = J.get(item, "name")
        k = J.kind(name)
        return F.when(J.truthy(name, k), F.substring(J.text_of(name, k), 1, 10)).otherwise(F.lit(""))
    if field.default is None or field.default is NO_DEFAULT:
        return F.lit(None)
    return F.lit(field.default)


def _convert(v: Column, k: Column, field_type: str) -> Column:
    if field_type == "int":
        return J.int_of(v, k)
    if field_type == "date":
        return J.date_of(v, k)
    return J.text_of(v, k)


def _field_value(item: Column, field: Field) -> Column:
    """The final value of one field, for callers that need only the value."""
    chosen, _, use_default = _choose(item, field)
    return F.when(use_default, _default_value(item, field)).otherwise(
        _convert(chosen, J.kind(chosen), field.type))


def _described(values: Column, field_type: str) -> Column:
    """Each variant of an array as a struct: its kind, truthiness and converted value, whether it is bad, and how it read if so.

    One lambda serves all fields, so the generated code stays small however many a table has.
    """
    kinds = F.transform(values, lambda v: F.struct(v.alias("v"), J.kind(v).alias("kind")))
    read = F.transform(kinds, lambda o: F.struct(o["v"].alias("v"), o["kind"].alias("kind"), _convert(o["v"], o["kind"], field_type).alias("value")))
    return F.transform(read, lambda o: F.struct(
        o["kind"].alias("kind"), o["value"].alias("value"), J.truthy(o["v"], o["kind"]).alias("truthy"),
        (~o["kind"].isin(J.ABSENT, J.NULL) & o["value"].isNull()).alias("bad"),
        F.when(~o["kind"].isin(J.ABSENT, J.NULL) & o["value"].isNull(), J.raw_text(o["v"], o["kind"])).alias("raw")))


def _field_columns(f: Field, operands: list[Column], prefix: Column) -> list[Column]:
    """value, source, kind, bad flag and bad value of one field, picked from its described operands."""
    c = f.column
    labels = [".".join(p) for p in f.operands]
    none = F.lit(None)
    if f.default is NO_DEFAULT:
        last = operands[-1]
        value, src, kind, flag, given = last["value"], F.lit(labels[-1]), last["kind"], last["bad"], last["raw"]
    else:
        value = prefix if f.default == NAME_PREFIX else F.lit(f.default)
        src, kind, flag, given = F.lit("default"), F.lit("default"), F.lit(False), none.cast("string")
    for o, label in reversed(list(zip(operands, labels))) if f.has_alternatives else ():
        value = F.when(o["truthy"], o["value"]).otherwise(value)
        src = F.when(o["truthy"], F.lit(label)).otherwise(src)
        kind = F.when(o["truthy"], o["kind"]).otherwise(kind)
        flag = F.when(o["truthy"], o["bad"]).otherwise(flag)
        given = F.when(o["truthy"], o["raw"]).otherwise(given)
    return [value.alias(c), src.alias(f"{c}__src"), kind.alias(f"{c}__kind"), flag.alias(f"{c}__bad"), given.alias(f"{c}__raw")]


def normalize(items: DataFrame, table: str, item_col: str = "item") -> DataFrame:
    """Apply a table's field specs to item objects.

    Adds, per column c: ``c`` (typed value), ``c__src`` (the key path that supplied
    it, or 'default'), ``c__kind`` (JSON kind of the chosen operand, or 'default'),
    ``c__bad`` (a value is there but has the wrong type or cannot be converted) and
    ``c__raw`` (that value as the feed gave it, else null).
    Three projections follow each other: the operands of all fields are looked up, then
    described, then each field picks its own.
    """
    keep = [c for c in items.columns if c != item_col]
    operands, described, fields = _projections(table, item_col)
    return items.select(*keep, *operands).select(*keep, *described).select(*keep, *fields)


@cache
def _projections(table: str, item_col: str) -> tuple[list[Column], list[Column], list[Column]]:
    """The columns of the three projections; built once, as each of their thousands of parts is a call to the JVM."""
    places: dict[str, list[tuple[str, ...]]] = {}
    for f in SPECS[table]:
        places.setdefault(f.type, []).extend(f.operands)
    operands = [F.array(*(J.get(F.col(item_col), *path) for path in paths)).alias(f"_{kind}") for kind, paths in places.items()]
    described = [_described(F.col(f"_{kind}"), kind).alias(f"_{kind}") for kind in places]
    operand = lambda kind, path: F.get(f"_{kind}", places[kind].index(path))
    fields = []
    for f in SPECS[table]:
        prefix = None
        if f.default == NAME_PREFIX:
            name = operand("text", ("name",))
            prefix = F.when(name["truthy"], F.substring(name["value"], 1, 10)).otherwise(F.lit(""))
        value, *rest = _field_columns(f, [operand(f.type, path) for path in f.operands], prefix)
        fields += [value.cast(TABLES[table].schema[f.column].dataType).alias(f.column), *rest]
    return operands, described, fields


def _order(branch: Column, outer: Column) -> Column:
    """Load order: fetched_at, document_id, branch, outer position, item position."""
    return F.struct(F.col("fetched_at"), F.col("document_id"), branch.alias("branch"),
                    F.coalesce(outer, F.lit(-1)).alias("outer"), F.col("item_pos").alias("pos"))


def category_rows(docs: DataFrame) -> DataFrame:
    rows = normalize(category_items(docs), "categories")
    return rows.withColumn("_ord", _order(F.lit(0), F.lit(None)))


def _enclosing_id(items: DataFrame, spec_field: Field, inherit: bool) -> DataFrame:
    """Keep the enclosing item's id (when inheriting) and drop the enclosing item itself."""
    value = _field_value(F.col("_parent"), spec_field) if inherit else F.lit(None).cast("string")
    return items.withColumn("_enclosing_id", value).drop("_parent")


def _inherit(rows: DataFrame, column: str) -> DataFrame:
    return rows.withColumn(column, F.coalesce(F.col(column), F.col("_enclosing_id"))).drop("_enclosing_id")


def competition_rows(docs: DataFrame, inherit_parent_id: bool = False) -> DataFrame:
    """Nested competitions (branch 'nested') then top-level ones (branch 'top'), in load order.

    A nested competition does not take its enclosing category's id unless
    ``inherit_parent_id`` is set; then a missing category_id is filled from it.
    """
    nested = (_enclosing_id(nested_competition_items(docs), CATEGORY_SPEC[0], inherit_parent_id)
              .withColumn("branch", F.lit("nested")))
    top = (top_competition_items(docs).withColumn("outer_pos", F.lit(None).cast("int"))
           .withColumn("_enclosing_id", F.lit(None).cast("string")).withColumn("branch", F.lit("top")))
    rows = _inherit(normalize(nested.unionByName(top), "competitions"), "category_id")
    return rows.withColumn("_ord", _order(F.when(F.col("branch") == "nested", 0).otherwise(1),
                                          F.col("outer_pos")))


def complex_rows(docs: DataFrame) -> DataFrame:
    return normalize(complex_items(docs), "complexes").withColumn("_ord", _order(F.lit(0), F.lit(None)))


def venue_rows(docs: DataFrame, inherit_parent_id: bool = False) -> DataFrame:
    """Venues of every complex; ``inherit_parent_id`` fills a missing complex_id from the complex."""
    items = _enclosing_id(venue_items(docs), COMPLEX_SPEC[0], inherit_parent_id)
    rows = _inherit(normalize(items, "venues"), "complex_id")
    return rows.withColumn("_ord", _order(F.lit(0), F.col("complex_pos")))


def competitor_rows(docs: DataFrame) -> DataFrame:
    """Competitors embedded in ranking items whose competitor is a non-empty object."""
    items = ranking_items(docs)
    comp = J.get(F.col("item"), "competitor")
    embedded = items.filter(J.is_nonempty_object(comp)).withColumn("item", comp)
    return normalize(embedded, "competitors").withColumn("_ord", _order(F.lit(0), F.lit(None)))


def ranking_rows(docs: DataFrame) -> DataFrame:
    rows = normalize(ranking_items(docs), "competitor_rankings")
    return rows.withColumn("_ord", _order(F.lit(0), F.lit(None)))


ROWS = {"categories": category_rows, "competitions": competition_rows, "complexes": complex_rows,
        "venues": venue_rows, "competitors": competitor_rows, "competitor_rankings": ranking_rows}


@cache
def bad_columns(table: str) -> Column:
    """Comma-separated columns whose values failed conversion, in column order ('' if none)."""
    cols = [f.column for f in SPECS[table]]
    return F.concat_ws(",", *[F.when(F.col(f"{c}__bad"), F.lit(c)) for c in cols])
