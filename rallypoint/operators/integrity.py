"""Checks over stored tables: dangling references and names shared by several ids."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallypoint.schemas import TABLES


def stored_reference_orphans(tables: dict[str, DataFrame]) -> DataFrame:
    """Stored child rows whose non-null foreign key matches no parent key exactly."""
    parts = []
    for child, spec in TABLES.items():
        for column, (parent, parent_key) in spec.references.items():
            keys = tables[parent].select(F.col(parent_key).alias("_parent_key"))
            rows = tables[child].filter(F.col(column).isNotNull())
            orphans = rows.join(keys, rows[column] == keys["_parent_key"], "left_anti")
            parts.append(orphans.select(
                F.lit(child).alias("table_name"), F.col(spec.key).cast("string").alias("row_id"),
                F.lit(column).alias("column_name"), F.col(column).alias("value")))
    return reduce(DataFrame.unionByName, parts)


STORED_REFERENCE_ORPHANS_SQL = """
SELECT 'competitions' AS table_name, competition_id AS row_id, 'category_id' AS column_name, category_id AS value
FROM competitions WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM categories)
UNION ALL
SELECT 'competitions', competition_id, 'parent_id', parent_id
FROM competitions WHERE parent_id IS NOT NULL AND parent_id NOT IN (SELECT competition_id FROM competitions)
UNION ALL
SELECT 'venues', venue_id, 'complex_id', complex_id
FROM venues WHERE complex_id IS NOT NULL AND complex_id NOT IN (SELECT complex_id FROM complexes)
UNION ALL
SELECT 'competitor_rankings', CAST(rank_id AS VARCHAR), 'competitor_id', competitor_id
FROM competitor_rankings
WHERE competitor_id IS NOT NULL AND competitor_id NOT IN (SELECT competitor_id FROM competitors)
"""

NAME_COLUMNS = {"categories": "category_name", "competitions": "competition_name",
                "complexes": "complex_name", "competitors": "name"}


def namesake_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Exact names held by two or more rows of a table, since name groupings merge them."""
    parts = [tables[t].groupBy(F.col(c).alias("name")).agg(F.count(F.lit(1)).alias("ids"))
             .filter(F.col("ids") >= 2).select(F.lit(t).alias("table_name"), "name", "ids")
             for t, c in NAME_COLUMNS.items()]
    return reduce(DataFrame.unionByName, parts)


NAMESAKE_REPORT_SQL = """
SELECT 'categories' AS table_name, category_name AS name, COUNT(*) AS ids FROM categories
GROUP BY category_name HAVING COUNT(*) >= 2
UNION ALL SELECT 'competitions', competition_name, COUNT(*) FROM competitions
GROUP BY competition_name HAVING COUNT(*) >= 2
UNION ALL SELECT 'complexes', complex_name, COUNT(*) FROM complexes
GROUP BY complex_name HAVING COUNT(*) >= 2
UNION ALL SELECT 'competitors', name, COUNT(*) FROM competitors
GROUP BY name HAVING COUNT(*) >= 2
"""
