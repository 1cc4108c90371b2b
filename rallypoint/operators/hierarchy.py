"""Walks up the competition hierarchy (parent_id links), as iterated joins.

The hierarchy may hold chains of any depth, parents missing from the table, self
parents and cycles. Every walk is a loop of joins of the whole table with itself;
each round is written to the shared folder, which cuts lineage, lets a job survive lost
executors and gives the next round's joins real sizes to plan with. No round collects rows: the driver only reads one count per
round to know when to stop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rallypoint.session import written


def _links(competitions: DataFrame, *more: str) -> DataFrame:
    """(id, parent, whether the parent is stored) of every competition, and the columns ``more``."""
    ids = competitions.select(F.col("competition_id").alias("_pid")).distinct()
    c = competitions.select(F.col("competition_id").alias("id"), F.col("parent_id").alias("parent"), *more)
    known = c.join(ids, c.parent == ids._pid, "left").select(
        "id", "parent", *more, F.col("_pid").isNotNull().alias("parent_stored"))
    return known


def _follow(state: DataFrame) -> DataFrame:
    """Resolve every row from the nearest resolved one above it, by pointer jumping.

    ``state`` has id, jump (a competition further up), dist (the links it spans), and
    status, root_id and depth, null until resolved. A round replaces the jump by the
    jump's jump, so a chain of length L resolves in about log2(L) rounds. Rows left
    after a round that resolves nothing lie on a cycle or lead into one.
    """
    state = written(state, "hierarchy")
    unresolved = state.filter(F.col("status").isNull()).count()
    while unresolved:
        t = state.select(F.col("id").alias("t_id"), F.col("jump").alias("t_jump"), F.col("dist").alias("t_dist"),
                         F.col("status").alias("t_status"), F.col("root_id").alias("t_root"),
                         F.col("depth").alias("t_depth"))
        joined = state.join(t, state.jump == t.t_id, "left")
        done_now = F.col("status").isNull() & F.col("t_status").isNotNull()
        both_open = F.col("status").isNull() & F.col("t_status").isNull()
        state = written(joined.select(
            "id",
            F.when(both_open, F.col("t_jump")).alias("jump"),
            F.when(both_open, F.col("dist") + F.col("t_dist")).otherwise(F.col("dist")).alias("dist"),
            F.when(done_now, F.col("t_status")).otherwise(F.col("status")).alias("status"),
            F.when(done_now, F.col("t_root")).otherwise(F.col("root_id")).alias("root_id"),
            F.when(done_now, F.col("dist") + F.col("t_depth")).otherwise(F.col("depth")).alias("depth"),
        ), "hierarchy")
        left = state.filter(F.col("status").isNull()).count()
        if left == unresolved:
            break
        unresolved = left
    return state


def _start(rows: DataFrame, status: Column) -> DataFrame:
    """The state of ``_follow`` for rows (id, parent): those with a status are resolved."""
    return rows.withColumn("status", status).select(
        "id", F.when(F.col("status").isNull(), F.col("parent")).alias("jump"), F.lit(1).cast("bigint").alias("dist"),
        "status", F.when(F.col("status").isNotNull(), F.col("id")).alias("root_id"),
        F.when(F.col("status").isNotNull(), F.lit(0).cast("bigint")).alias("depth"))


def competition_tree_paths(competitions: DataFrame) -> DataFrame:
    """Top ancestor, depth and status ('ok', 'missing_parent' or 'cycle') of every competition."""
    status = F.when(F.col("parent").isNull(), "ok").when(~F.col("parent_stored"), "missing_parent")
    return _follow(_start(_links(competitions), status)).select(
        F.col("id").alias("competition_id"), "root_id", F.col("depth").cast("int").alias("depth"),
        F.coalesce(F.col("status"), F.lit("cycle")).alias("status"))


def _cycle_members(links: DataFrame) -> DataFrame:
    """(member, cycle): the competitions on cycles, with the smallest id of their cycle.

    ``links`` (id, parent) holds only competitions on cycles or leading into one. Each
    round doubles the links that a jump spans. Jumps longer than every tail end on cycles
    only; then their targets no longer get fewer. ``low`` is the smallest id passed.
    """
    state = links.select("id", F.col("parent").alias("jump"), F.col("id").alias("low"))
    state = written(state, "hierarchy")
    targets = state.select("jump").distinct().count()
    while True:
        t = state.select(F.col("id").alias("jump"), F.col("jump").alias("next"), F.col("low").alias("next_low"))
        state = written(state.join(t, "jump").select(
            "id", F.col("next").alias("jump"), F.least("low", "next_low").alias("low"),
            (F.col("next_low") < F.col("low")).alias("lower")), "hierarchy")
        seen = state.agg(F.count_distinct("jump").alias("targets"), F.count_if("lower").alias("lower")).first()
        if seen.targets == targets and not seen.lower:
            members = state.select(F.col("jump").alias("id")).distinct()
            return state.join(members, "id").select(F.col("id").alias("member"), F.col("low").alias("cycle"))
        targets = seen.targets


def competition_descendant_counts(competitions: DataFrame) -> DataFrame:
    """Per competition: direct children and all distinct competitions below it at any depth.

    The members of a cycle are all below each other, so a cycle counts as one node that
    weighs its size. Each round adds to a node the counts of the nodes exactly 2^j links
    below it: log2(depth) rounds, one row per competition, no (descendant, ancestor) pairs.
    """
    links = written(_links(competitions), "hierarchy")
    inside = links.filter("parent_stored").select("id", "parent")
    looping = competition_tree_paths(competitions).filter("status = 'cycle'").select(F.col("competition_id").alias("id"))
    members = written(_cycle_members(inside.join(looping, "id")), "hierarchy")
    single = links.join(members, links.id == members.member, "left_anti").select(
        "id", F.when(F.col("parent_stored"), F.col("parent")).alias("parent"))
    nodes = (single.join(members, single.parent == members.member, "left")
             .select("id", F.coalesce("cycle", "parent").alias("jump"), F.lit(1).cast("bigint").alias("n"))
             .unionByName(members.groupBy(F.col("cycle").alias("id")).agg(F.count("*").alias("n"))
                          .withColumn("jump", F.lit(None).cast("string"))))
    nodes = written(nodes, "hierarchy")
    while not nodes.filter("jump IS NOT NULL").isEmpty():
        lower = nodes.filter("jump IS NOT NULL")
        below = lower.groupBy(F.col("jump").alias("id")).agg(F.sum("n").alias("more"))
        up = lower.select(F.col("id").alias("jump"), F.col("jump").alias("next"))
        nodes = written(nodes.join(up, "jump", "left").join(below, "id", "left").select(
            "id", F.col("next").alias("jump"), (F.col("n") + F.coalesce("more", F.lit(0))).alias("n")), "hierarchy")
    kids = (links.filter(F.col("parent_stored") & (F.col("parent") != F.col("id")))
            .groupBy(F.col("parent").alias("id")).agg(F.count(F.lit(1)).alias("children")))
    ids = links.select("id").distinct().join(members, F.col("id") == F.col("member"), "left")
    counts = nodes.select(F.col("id").alias("node"), "n")
    return (ids.join(kids, "id", "left").join(counts, F.coalesce("cycle", "id") == F.col("node"))
            .select(F.col("id").alias("competition_id"), F.coalesce("children", F.lit(0)).cast("bigint").alias("children"),
                    (F.col("n") - 1).alias("descendants")))


def quarantine_orphans(competitions: DataFrame, categories: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept competitions, removed competitions with their round), repeating until stable.

    Round 1 removes competitions with an unknown category or parent; each later round
    removes those whose parent was removed. So a competition's round is 1 plus the links
    up to the nearest one that round 1 removes. Cycles whose members all remain are kept.
    """
    known = categories.select(F.col("category_id").alias("_cat")).distinct()
    rows = _links(competitions.join(known, F.col("category_id") == F.col("_cat"), "left")
                  .withColumn("bad", F.col("category_id").isNotNull() & F.col("_cat").isNull()), "bad")
    status = (F.when(F.col("bad") | (F.col("parent").isNotNull() & ~F.col("parent_stored")), "removed")
              .when(F.col("parent").isNull(), "kept"))
    removed = _follow(_start(rows, status)).filter("status = 'removed'").groupBy(
        F.col("id").alias("competition_id")).agg((F.min("depth") + 1).cast("int").alias("round"))
    return competitions.join(removed, "competition_id", "left_anti"), removed
