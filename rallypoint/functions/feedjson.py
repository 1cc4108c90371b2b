"""Reading feed JSON held as VARIANT, with the feed's fallback rules.

A feed value is looked up by a key path; a path through something that is not an
object is absent. ``a‖b‖…`` takes the first truthy operand, else the last one (or a
constant default). Falsy values: absent, JSON null, false, any numeric zero, "", [],
{}. Text columns take strings as they are and numbers as their decimal text; an
object, array or boolean gives null and counts as a type violation. Decimal text has
no exponent and no trailing zeros (``1e10`` is 10000000000, ``1.50`` is 1.5). Integer columns
accept numbers and numeric text, rounded half away from zero, within 32 bits. Dates
must read ``yyyy-MM-dd`` and exist. Everything here is a JVM expression, so it
stays inside whole-stage code generation.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

ABSENT, NULL, BOOLEAN, STRING, NUMBER, OBJECT, ARRAY = (
    "absent", "null", "boolean", "string", "number", "object", "array")

_INT_MIN, _INT_MAX = -(2 ** 31), 2 ** 31 - 1
_NUMERIC_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
_END_OF_BODY = uuid.uuid4().hex
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def path_expr(*keys: str | int) -> str:
    parts = []
    for k in keys:
        parts.append(f"[{k}]" if isinstance(k, int) else "['" + k.replace("'", "\\'") + "']")
    return "$" + "".join(parts)


def get(v: Column, *keys: str) -> Column:
    """The variant at a key path of ``v``; null when any step is missing or not an object."""
    return F.try_variant_get(v, path_expr(*keys), "variant")


def kind(v: Column) -> Column:
    """JSON kind of a variant value: absent, null, boolean, string, number, object or array."""
    s = F.schema_of_variant(v)
    return (F.when(v.isNull(), F.lit(ABSENT)).when(s == "VOID", F.lit(NULL))
            .when(s == "BOOLEAN", F.lit(BOOLEAN)).when(s == "STRING", F.lit(STRING))
            .when(s.startswith("OBJECT"), F.lit(OBJECT)).when(s.startswith("ARRAY"), F.lit(ARRAY))
            .otherwise(F.lit(NUMBER)))


def is_nonempty_object(v: Column) -> Column:
    s = F.schema_of_variant(v)
    return F.coalesce(s.startswith("OBJECT<") & (s != "OBJECT<>"), F.lit(False))


def truthy(v: Column, k: Column) -> Column:
    """Python truthiness of a JSON value of kind ``k``."""
    return F.coalesce(
        F.when(k.isin(ABSENT, NULL), F.lit(False))
        .when(k == BOOLEAN, F.try_variant_get(v, "$", "boolean"))
        .when(k == STRING, F.try_variant_get(v, "$", "string") != F.lit(""))
        .when(k == NUMBER, F.try_variant_get(v, "$", "double") != F.lit(0.0))
        .when(k == OBJECT, F.schema_of_variant(v) != F.lit("OBJECT<>"))
        .when(k == ARRAY, F.size(F.try_variant_get(v, "$", "array<variant>")) > 0),
        F.lit(False))


def array_at(v: Column, key: str) -> Column:
    """The array under ``key``, or null when it is absent or not an array."""
    return F.try_variant_get(v, path_expr(key), "array<variant>")


def first_nonempty_array(v: Column, keys: tuple[str, ...]) -> tuple[Column, Column]:
    """The first of ``keys`` holding a non-empty array (lists are never merged), and that key."""
    arrays = [array_at(v, k) for k in keys]
    chosen, source = F.lit(None), F.lit(None).cast("string")
    for key, arr in reversed(list(zip(keys, arrays))):
        nonempty = F.coalesce(F.size(arr) > 0, F.lit(False))
        chosen = F.when(nonempty, arr).otherwise(chosen)
        source = F.when(nonempty, F.lit(key)).otherwise(source)
    return chosen, source


def parse_body(body: Column) -> Column:
    """The JSON value of ``body``, or null when the text is not exactly one JSON value.

    The parser stops after the first value and ignores what follows, so the text is
    parsed as the first element of an array whose second is a marker that no text can
    know: text after the value then breaks the array or moves the marker.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), body, F.lit(f',"{_END_OF_BODY}"]')))
    whole = F.try_variant_get(wrapped, "$[1]", "string") == _END_OF_BODY
    return F.when(whole, F.try_variant_get(wrapped, "$[0]", "variant"))


def _decimal_text(v: Column) -> Column:
    text = F.try_variant_get(v, "$", "string")
    # 345 places print every double in full; decimals and whole numbers are plain already
    plain = F.regexp_replace(F.format_string("%.345f", F.try_variant_get(v, "$", "double")), r"\.?0+$", "")
    return F.when(text.rlike(r"E|\.0$"), plain).otherwise(text)


def text_of(v: Column, k: Column) -> Column:
    """Strings as they are, numbers as decimal text; null for other kinds."""
    return F.when(k == STRING, F.try_variant_get(v, "$", "string")).when(k == NUMBER, _decimal_text(v))


def raw_text(v: Column, k: Column) -> Column:
    """A value as the feed gave it: strings without quotes, anything else as JSON."""
    return F.when(k == STRING, F.try_variant_get(v, "$", "string")).otherwise(F.to_json(v))


def int_of(v: Column, k: Column) -> Column:
    """A 32-bit integer from a number or numeric text, rounded once, half away from zero."""
    exact = "decimal(38,28)"  # ten digits hold every 32-bit integer; the rest keep the fraction
    text = F.try_variant_get(v, "$", "string")
    dec = (F.when(k == NUMBER, F.try_variant_get(v, "$", exact))
           .when((k == STRING) & text.rlike(_NUMERIC_TEXT), F.trim(text).try_cast(exact)))
    rounded = F.round(dec, 0)
    return F.when((rounded >= _INT_MIN) & (rounded <= _INT_MAX), rounded.cast("int"))


def date_of(v: Column, k: Column) -> Column:
    """A date from ``yyyy-MM-dd`` text naming a real day; null otherwise."""
    text = F.try_variant_get(v, "$", "string")
    return F.when((k == STRING) & text.rlike(_DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))

