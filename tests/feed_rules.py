"""A plain-Python statement of the feed rules, used only to check the Spark jobs.

It walks each decoded document with dicts and lists, one item at a time, the way
the rules are written down: truthiness as in Python, text as given or as the
decimal text of a number, integers rounded half away from zero within 32 bits,
dates as real yyyy-MM-dd days.
"""

from __future__ import annotations

import datetime as dt
import decimal
import json
import re

import pyarrow.parquet as pq

NUMERIC = re.compile(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")
MISSING = object()


def load_documents(path):
    """Distinct documents: (document_id, batch_id, feed, fetched_at, body)."""
    t = pq.read_table(path).to_pylist()
    seen = {}
    for r in t:
        seen.setdefault(r["document_id"], r)
    return list(seen.values())


def _pairs_last(pairs):
    return dict(pairs)


def decode(body):
    if body is None:
        return "null", None
    try:
        doc = json.loads(body, object_pairs_hook=_pairs_last, parse_float=decimal.Decimal)
    except ValueError:
        return "invalid", None
    if not isinstance(doc, dict):
        return "not_object", None
    return "ok", doc


def truthy(v):
    if v is MISSING or v is None:
        return False
    return bool(v)


def lookup(obj, path):
    cur = obj
    for key in path.split("."):
        if not isinstance(cur, dict) or key not in cur:
            return MISSING
        cur = cur[key]
    return cur


def kind(v):
    if v is MISSING:
        return "absent"
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, str):
        return "string"
    if isinstance(v, (int, float, decimal.Decimal)):
        return "number"
    if isinstance(v, dict):
        return "object"
    return "array"


def text(v):
    k = kind(v)
    if k == "string":
        return v
    if k == "number":
        if isinstance(v, decimal.Decimal):
            return format(v.normalize(), "f")
        return str(v)
    return None


def integer(v):
    k = kind(v)
    if k == "number":
        d = decimal.Decimal(v)
    elif k == "string" and NUMERIC.match(v):
        d = decimal.Decimal(v.strip())
    else:
        return None
    r = int(d.to_integral_value(rounding=decimal.ROUND_HALF_UP))
    return r if -(2 ** 31) <= r < 2 ** 31 else None


def date(v):
    if kind(v) != "string" or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
        return None
    try:
        return dt.date.fromisoformat(v)
    except ValueError:
        return None


NO_DEFAULT = object()
PREFIX = object()

SPECS = {
    "categories": [("category_id", ["id"], NO_DEFAULT, "text"),
                   ("category_name", ["name", "category_name"], "", "text")],
    "competitions": [("competition_id", ["id", "competition_id"], NO_DEFAULT, "text"),
                     ("competition_name", ["name", "competition_name"], "", "text"),
                     ("parent_id", ["parent_id"], NO_DEFAULT, "text"),
                     ("type", ["type", "competition_type"], "", "text"),
                     ("gender", ["gender", "gender_type"], "", "text"),
                     ("category_id", ["category_id", "category.id"], NO_DEFAULT, "text")],
    "complexes": [("complex_id", ["id"], NO_DEFAULT, "text"),
                  ("complex_name", ["name", "complex_name"], "", "text")],
    "venues": [("venue_id", ["id"], NO_DEFAULT, "text"),
               ("venue_name", ["name", "venue_name"], "", "text"),
               ("city_name", ["city.name", "city_name"], "", "text"),
               ("country_name", ["country.name", "country_name"], "", "text"),
               ("country_code", ["country.code", "country_code"], "UNK", "text"),
               ("timezone", ["timezone", "tz"], "", "text"),
               ("complex_id", ["complex_id", "complex.id"], NO_DEFAULT, "text")],
    "competitors": [("competitor_id", ["id"], NO_DEFAULT, "text"),
                    ("name", ["name", "full_name"], "", "text"),
                    ("country", ["country.name", "country_name"], "", "text"),
                    ("country_code", ["country.code", "country_code"], "UNK", "text"),
                    ("abbreviation", ["abbreviation", "abbr"], PREFIX, "text")],
    "competitor_rankings": [("rank_pos", ["rank"], NO_DEFAULT, "int"),
                            ("movement", ["movement"], 0, "int"),
                            ("points", ["points"], 0, "int"),
                            ("competitions_played", ["competitions_played", "competitions"], 0, "int"),
                            ("competitor_id", ["competitor.id", "competitor_id"], NO_DEFAULT, "text"),
                            ("ranking_date", ["ranking_date"], None, "date")],
}
LIMITS = {"category_id": 50, "competition_id": 50, "parent_id": 50, "complex_id": 50, "venue_id": 50,
          "competitor_id": 50, "country_code": 3, "type": 20, "gender": 10, "abbreviation": 10}
REQUIRED = {"categories": "category_id", "competitions": "competition_id", "complexes": "complex_id",
            "venues": "venue_id", "competitors": "competitor_id", "competitor_rankings": "rank_pos"}


def field(item, column, paths, default, typ):
    """(value, source, kind of chosen, bad) of one field."""
    ops = [lookup(item, p) for p in paths]
    has_alt = len(paths) > 1 or default is not NO_DEFAULT
    chosen, src = None, None
    for p, v in zip(paths, ops):
        if truthy(v):
            chosen, src = v, p
            break
    if src is None:
        if not has_alt or default is NO_DEFAULT:
            chosen, src = ops[-1], paths[-1]
        else:
            if default is PREFIX:
                nm = lookup(item, "name")
                val = (text(nm) or "")[:10] if truthy(nm) else ""
            else:
                val = default
            return val, "default", "default", False
    k = kind(chosen)
    conv = {"text": text, "int": integer, "date": date}[typ](chosen)
    return conv, src, k, (k not in ("absent", "null") and conv is None)


def list_of(doc, keys):
    for k in keys:
        v = doc.get(k, MISSING)
        if isinstance(v, list) and v:
            return k, v
    return None, []


def rows(docs, table):
    """Normalised rows: dict with document_id, path, ord, columns and per-column meta."""
    out = []
    for d in docs:
        status, doc = decode(d["body"])
        if status != "ok":
            continue
        base = {"document_id": d["document_id"], "fetched_at": d["fetched_at"], "batch_id": d["batch_id"]}
        items = []
        if d["feed"] == "competitions" and table in ("categories", "competitions"):
            key, cats = list_of(doc, ("categories", "category"))
            for i, cat in enumerate(cats):
                if not isinstance(cat, dict):
                    continue
                if table == "categories":
                    items.append((cat, f"$.{key}[{i}]", dict(item_pos=i), (0, -1, i)))
                else:
                    comps = cat.get("competitions")
                    for j, c in enumerate(comps if isinstance(comps, list) else []):
                        if isinstance(c, dict):
                            items.append((c, f"$.{key}[{i}].competitions[{j}]",
                                          dict(branch="nested", outer_pos=i, item_pos=j), (0, i, j)))
            if table == "competitions":
                key, comps = list_of(doc, ("competitions", "items"))
                for j, c in enumerate(comps):
                    if isinstance(c, dict):
                        items.append((c, f"$.{key}[{j}]", dict(branch="top", outer_pos=None, item_pos=j),
                                      (1, -1, j)))
        elif d["feed"] == "complexes" and table in ("complexes", "venues"):
            key, cxs = list_of(doc, ("complexes", "items"))
            for i, cx in enumerate(cxs):
                if not isinstance(cx, dict):
                    continue
                if table == "complexes":
                    items.append((cx, f"$.{key}[{i}]", dict(item_pos=i), (0, -1, i)))
                else:
                    vs = cx.get("venues")
                    for j, v in enumerate(vs if isinstance(vs, list) else []):
                        if isinstance(v, dict):
                            items.append((v, f"$.{key}[{i}].venues[{j}]", dict(complex_pos=i, item_pos=j),
                                          (0, i, j)))
        elif d["feed"] == "doubles_rankings" and table in ("competitors", "competitor_rankings"):
            key, its = list_of(doc, ("rankings", "items"))
            for i, it in enumerate(its):
                if not isinstance(it, dict):
                    continue
                if table == "competitor_rankings":
                    items.append((it, f"$.{key}[{i}]", dict(item_pos=i), (0, -1, i)))
                else:
                    comp = it.get("competitor")
                    if isinstance(comp, dict) and comp:
                        items.append((comp, f"$.{key}[{i}]", dict(item_pos=i), (0, -1, i)))
        for item, path, pos, order in items:
            r = dict(base, path=path, ord=(d["fetched_at"], d["document_id"]) + order, **pos)
            for column, paths, default, typ in SPECS[table]:
                v, src, k, bad = field(item, column, paths, default, typ)
                r[column + "__empty"] = lookup(item, paths[-1]) == ""
                r[column], r[column + "__src"], r[column + "__kind"], r[column + "__bad"] = v, src, k, bad
            out.append(r)
    return out


def violations(rs, table):
    """(document_id, path, column, rule) of required, type and length violations."""
    out = []
    req = REQUIRED[table]
    for r in rs:
        if r[req] is None and (r[req + "__kind"] in ("absent", "null") or r[req + "__empty"]):
            out.append((r["document_id"], r["path"], req, "required"))
        for column, paths, default, typ in SPECS[table]:
            if r[column + "__bad"]:
                out.append((r["document_id"], r["path"], column, "type"))
            elif typ == "text" and r[column] is not None and len(r[column]) > LIMITS.get(column, 100):
                out.append((r["document_id"], r["path"], column, "length"))
    return out
