"""rallypoint: tennis competition data on Spark.

Ingest turns raw JSON feed documents (competitions, complexes, doubles rankings)
into six normalised tables, checks them, and merges each batch into what is
stored. Analytics answer questions about competition hierarchies, venues,
leaderboards and countries. Everything is a DataFrame function, so Catalyst
plans it and the work scales out with the cluster.
"""

from rallypoint.schemas import TABLES, TableSpec
from rallypoint.session import configure, shared_dir

__all__ = ["TABLES", "TableSpec", "configure", "shared_dir"]
