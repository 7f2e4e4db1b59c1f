"""Connected groups of similar items, found without comparing all pairs of a group.

``linked_groups`` serves every near-duplicate operator. Items that share a
block key are candidates. Each is first compared with two items of its block
only: the one that shares most keys with others, which is close to the centre of
any group of copies, and the smallest. That joins most large groups at two pairs
per item. Members that this leaves outside the largest group of their block are then
compared with all of the block, so every two items of a block are either in one
group already or compared. Nothing is capped, and no group is gathered in one
task or on the driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coopsense.session import shared_dir

#: Rows of a narrow table that may be sent to every executor, some tens of megabytes.
BROADCAST_ROWS = 500_000
#: Rows of a block, on either side, that are compared with each other at once.
CELL_ROWS = 1000
#: Pairs that one task tests exactly. They are few bytes but much work, so their number sets the tasks.
PAIRS_PER_TASK = 2000


def written(df: DataFrame) -> DataFrame:
    """The same rows, checkpointed in the shared folder so that lost executors cost no recomputation."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def narrow(df: DataFrame, rows: int | None = None) -> DataFrame:
    """``df``, written once and marked for a broadcast join if it has few enough rows; otherwise Spark shuffles it.

    ``rows`` gives the count where one row of ``df`` stands for several.
    """
    df = written(df)
    return F.broadcast(df) if (df.count() if rows is None else rows) <= BROADCAST_ROWS else df


def components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` of every id in ``edges(a, b)``: the smallest id that it reaches.

    Each round hooks every root to the first of its neighbours in hash order and
    follows the hooks twice, so long chains shrink as fast as stars and the
    number of rounds grows with the logarithm of the longest path.
    """
    order = lambda x: F.struct(F.xxhash64(x).alias("h"), F.col(x).alias("id"))
    edges = written(edges.where("a <> b").select(F.col("a").cast("long"), F.col("b").cast("long")).distinct())
    roots = edges.select(F.explode(F.array("a", "b")).alias("id")).distinct().withColumn("root", F.col("id"))
    while not edges.isEmpty():
        ordered = edges.select(F.greatest(order("a"), order("b")).alias("hi"), F.least(order("a"), order("b")).alias("lo"))
        hooks = ordered.groupBy(F.col("hi.id").alias("root")).agg(F.min("lo").getField("id").alias("to"))
        for _ in range(2):
            further = hooks.select(F.col("root").alias("to"), F.col("to").alias("then"))
            hooks = hooks.join(further, "to", "left").select("root", F.coalesce("then", "to").alias("to"))
        hooks = written(hooks)
        roots = roots.join(hooks, "root", "left").select("id", F.coalesce("to", "root").alias("root"))
        for end in ("a", "b"):
            edges = edges.join(hooks.withColumnRenamed("root", end), end, "left").withColumn(end, F.coalesce("to", end)).drop("to")
        edges = written(edges.where("a <> b").distinct())
    roots = written(roots)
    names = roots.groupBy("root").agg(F.min("id").alias("component"))
    return written(roots.join(names, "root").select("id", "component"))


def linked_groups(keys: DataFrame, marks: DataFrame, alike: Callable[[str, str], Column],
                  details: Callable[[DataFrame], DataFrame], same: Callable[[str, str], Column]) -> DataFrame:
    """``(id, component)`` of all items with a link; items without one are left out.

    ``keys(id, key)`` holds the block keys and ``marks(id, mark)`` a small value
    of each item, by which ``alike`` rules out pairs before anything else is read.
    ``details(ids)`` returns ``(id, item)`` with what the exact test ``same``
    needs. Both tests take the names of two marks or items.
    """
    marks = narrow(marks)
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    met_by = keys.join(shared, "key").groupBy("id").agg(F.sum("n").alias("n"))
    ends = narrow(keys.join(shared.select("key"), "key").join(met_by, "id").groupBy("key")
                  .agg(F.min("id").alias("first"), F.max(F.struct("n", "id")).getField("id").alias("centre")))
    side = lambda rows, value, x: rows.select(F.col("id").alias(x), F.col(value).alias(f"{x}_{value}"))
    ordered = lambda a, b: (F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))

    def links(pairs: DataFrame) -> DataFrame:
        items = written(details(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()))
        met = pairs.join(side(items, "item", "b"), "b").join(side(items, "item", "a"), "a")
        return written(met.repartition(pairs.count() // PAIRS_PER_TASK + 1).where(same("a_item", "b_item")).select("a", "b"))

    met = keys.join(ends, "key").select("id", F.explode(F.array("first", "centre")).alias("end")).where("id <> end").select(*ordered("id", "end"))
    tried = written(met.join(side(marks, "mark", "a"), "a").join(side(marks, "mark", "b"), "b").where(alike("a_mark", "b_mark")).select("a", "b").distinct())
    found = links(tried)
    groups = components(found)
    rest = loose_links(keys.join(ends.select("key"), "key"), marks, groups, alike, details, same)
    return groups if rest.isEmpty() else components(found.unionByName(rest))


def loose_links(keys: DataFrame, marks: DataFrame, groups: DataFrame, alike: Callable[[str, str], Column],
                details: Callable[[DataFrame], DataFrame], same: Callable[[str, str], Column]) -> DataFrame:
    """Links ``(a, b)`` between items of one block but different groups.

    Members outside the largest group of their block meet the whole block. Large
    blocks are dealt over a grid of cells, so that no task holds one whole. Items
    travel to the cells and are tested there, each pair in the first block that
    both share, so a pair becomes a row only if it is a link.
    """
    placed = keys.join(groups, "id", "left").select("key", "id", F.coalesce("component", "id").alias("group"))
    parts = placed.groupBy("key", "group").agg(F.count("*").alias("n"))
    cells = lambda n: F.ceil(n / CELL_ROWS)
    blocks = (parts.groupBy("key").agg(F.max(F.struct("n", "group")).alias("core"), F.sum("n").alias("n")).where("n > core.n")
              .select("key", F.col("core.group").alias("core"), cells(F.col("n") - F.col("core.n")).alias("rows"), cells(F.col("n")).alias("columns")))
    members = written(placed.join(blocks, "key"))
    items = members.groupBy("id").agg(F.collect_list("key").alias("keys")).join(marks, "id").join(written(details(members.select("id").distinct())), "id")
    members = members.join(written(items), "id")
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.col(n))
    spread = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    named = lambda x: [F.col(c).alias(f"{x}_{c}") for c in ("id", "group", "mark", "item", "keys")]
    left = members.where("`group` <> core").select("key", dealt("rows").alias("row"), spread("columns").alias("column"), *named("a"))
    right = members.select("key", spread("rows").alias("row"), dealt("columns").alias("column"), (F.col("group") == F.col("core")).alias("central"), *named("b"))
    first_shared = F.array_min(F.array_intersect("a_keys", "b_keys")) == left.key
    met = left.join(right, (left.key == right.key) & (left.row == right.row) & (left.column == right.column) & (F.col("a_group") != F.col("b_group"))
                    & (F.col("central") | (F.col("a_id") < F.col("b_id"))) & alike("a_mark", "b_mark") & first_shared & same("a_item", "b_item"))
    return written(met.select(F.least("a_id", "b_id").alias("a"), F.greatest("a_id", "b_id").alias("b")))
