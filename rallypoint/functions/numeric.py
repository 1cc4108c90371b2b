"""Exact decimal arithmetic for averages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_mean(total: str, count: str, scale: int = 4, precision: int = 14) -> Column:
    """Column ``total / count`` rounded half away from zero to ``scale`` places, as a decimal.

    Integral division (``div``) of decimals is exact, so the result is rounded once;
    a decimal quotient kept at six places and then cast to four can round twice.
    """
    factor = 10 ** scale
    t = f"CAST(`{total}` AS DECIMAL(38,0))"
    c = f"CAST(`{count}` AS DECIMAL(38,0))"
    scaled = F.expr(f"(abs({t}) * {2 * factor} + {c}) div (2 * {c})").cast("decimal(38,0)")
    signed = F.when(F.col(total) < 0, -scaled).otherwise(scaled)
    return (signed / F.lit(factor)).cast(f"decimal({precision},{scale})")
