"""Shards that all hold the same mixture of sources, by proportional stratified interleaving.

The rows of each source are shuffled by a seeded hash and ranked. A row's rank
divided by its source's size says how far along its source it lies; sorting all
rows by that fraction interleaves the sources in proportion, so any stretch of
the order holds each source's share to within a row or two. Equal cuts of the
order are the shards: their row counts are at most one apart.

No task ever holds a whole source. The hash range is cut into bins, rows are
ranked inside their bin, and the bins' counts (a small table) give the rest.
The same is done again for the interleaved order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Ranges that a source's shuffle order and the interleaved order are cut into; a task ranks one at a time.
BINS = 4096
#: Steps by which each source starts a little later than the first position, so that small sources don't all meet there.
STARTS = 1024


def sharded(docs: DataFrame, shards: int = 16, seed: int = 1, source: str = "source", by: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` with ``shard`` (0 to ``shards - 1``) and ``slot``, the place in the shard, from 0 without gaps.

    Every row is kept, repeated ones too. A null ``source`` is a source of its
    own; rows with a null or repeated ``by`` are told apart by their other
    columns. Input columns named ``shard`` or ``slot`` are replaced. The same
    rows and seed give the same shards. All columns travel along, so pass only
    the needed ones: ids for a plan, texts to write the shards. An empty table
    gives an empty one.
    """
    # A null source has a key too, so that the join and the windows share one partitioning.
    key = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    rows = docs.select(F.struct(*docs.columns).alias("row"), key.alias("key"), F.xxhash64(F.lit(seed), by).alias("order"), F.xxhash64(*docs.columns).alias("tie"))
    rows = rows.withColumn("bin", F.shiftrightunsigned("order", 52))

    # How many rows of the source lie in earlier bins, and how many it has.
    of_source = Window.partitionBy("key")
    bins = (rows.groupBy("key", "bin").agg(F.count("*").alias("n"))
            .withColumn("before", F.sum("n").over(of_source.orderBy("bin")) - F.col("n")).withColumn("size", F.sum("n").over(of_source))
            .withColumn("start", F.pmod(F.xxhash64(F.lit(seed), "key"), F.lit(STARTS))))

    # The row of rank k lies at (k + start / STARTS) / size of the order. Its stretch, in whole numbers, and the first rank in a stretch:
    stretch = lambda k: F.expr(f"(({k}) * {STARTS} + start) * {BINS} div (size * {STARTS})")
    first = lambda b: F.expr(f"greatest(0, (({b}) * size * {STARTS} - start * {BINS} + {STARTS * BINS - 1}) div {STARTS * BINS})")
    spread = bins.select("*", F.explode(F.sequence(stretch("before"), stretch("before + n - 1"))).alias("stretch"))
    held = F.least(F.expr("before + n"), first("stretch + 1")) - F.greatest("before", first("stretch"))
    stretches = (spread.groupBy("stretch").agg(F.sum(held).alias("n"))
                 .select("stretch", (F.sum("n").over(Window.orderBy("stretch")) - F.col("n")).alias("earlier"), F.sum("n").over(Window.partitionBy()).alias("total")))

    placed = (rows.join(bins.drop("n"), ["key", "bin"])
              .withColumn("k", F.col("before") + F.row_number().over(Window.partitionBy("key", "bin").orderBy("order", "tie")) - 1)
              .withColumn("stretch", stretch("k"))
              .withColumn("fraction", (F.col("k") + F.col("start") / STARTS) / F.col("size")))
    place = F.row_number().over(Window.partitionBy("stretch").orderBy("fraction", "key", "order", "tie")) - 1 + F.col("earlier")
    cut = (placed.join(stretches, "stretch").withColumn("place", place)
           .withColumn("shard", F.expr(f"place * {shards} div total"))
           .withColumn("slot", F.expr(f"place - (shard * total + {shards - 1}) div {shards}")))
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c not in ("shard", "slot")]
    return cut.select(*kept, F.col("shard").cast("int"), F.col("slot").cast("long"))
