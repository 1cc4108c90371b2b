"""Connected components of a link table by distributed union-find."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """The smallest id connected to each linked id.

    ``links`` has two long columns, ``a`` and ``b``. Returns ``id`` and ``root``, one row
    for every id whose component has a smaller one; all other ids are their own root.

    Each round hooks every id's larger neighbours to its smallest one, then its smaller
    neighbours likewise, until only stars around the roots are left. The number of
    links never grows, and a hub with very many links is combined before it is moved.
    """
    edges = (
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("root"))
        .distinct()
        .checkpoint()
    )
    # done when every link leads to a root, that is, when no root has a link to a smaller id
    while not edges.join(edges.select(F.col("id").alias("root")), "root", "left_semi").isEmpty() or _forked(edges):
        both = edges.union(edges.select("root", "id"))
        low = both.groupBy("id").agg(F.min("root").alias("low")).select("id", F.least("id", "low").alias("low"))
        edges = both.join(low, "id").where("root > id").select(F.col("root").alias("id"), F.col("low").alias("root"))
        edges = edges.distinct()
        low = edges.groupBy("id").agg(F.min("root").alias("low"))
        rest = edges.join(low, "id").where("root <> low").select(F.col("root").alias("id"), F.col("low").alias("root"))
        edges = low.select("id", F.col("low").alias("root")).union(rest).distinct().checkpoint()
    return edges


def _forked(edges: DataFrame) -> bool:
    """Whether an id has links to several roots."""
    return not edges.groupBy("id").agg(F.count("*").alias("n")).where("n > 1").isEmpty()
