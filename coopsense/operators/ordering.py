"""Order-dependent work over one long sequence without a single partition.

The readings form one sequence ordered by time (and id to break ties). A plain
``Window.orderBy`` without ``partitionBy`` would pull every row into one task.
Instead Spark range-partitions the rows along the order, and each row keeps the
number of its range as its *bucket*. Windows then run per bucket, with the few
rows they need from earlier buckets supplied by :func:`with_preceding_rows`, and
positions are ranks inside a bucket plus the counts of earlier buckets.

Nothing about the order passes through the driver but Spark's own range bounds.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"
#: Rows of one range where the number of ranges follows the table, some tens of megabytes.
RANGE_ROWS = 1_000_000


def range_count(df: DataFrame) -> int:
    """How many ranges to deal ``df`` to: the session's shuffle partitions, or more so that none exceeds ``RANGE_ROWS`` by much."""
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), df.count() // RANGE_ROWS + 1)


def add_sequence_bucket(df: DataFrame, order: list, buckets: int | None = None, repeats: bool = False,
                        distinct: bool = False) -> DataFrame:
    """``df`` with ``_bucket``, which never decreases along ``order``; cached, so that every use sees the same ranges.

    There are as many buckets as shuffle partitions unless ``buckets`` says
    otherwise. With ``repeats``, rows that are equal in ``order`` may be dealt to
    several buckets, so one heavily repeated row does not weigh on one task. They
    are told apart by where they are stored, so ``df`` should come from a stored
    table, and ``order`` should tell all different rows apart. With ``distinct``,
    each different row stays once; equal rows share a range, so that needs no further shuffle.
    """
    count = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if repeats:
        ranges = df.withColumn("_copy", F.monotonically_increasing_id()).repartitionByRange(count, *order, "_copy").drop("_copy")
    else:
        ranges = df.repartitionByRange(count, *order)
    if distinct:
        ranges = ranges.dropDuplicates()
    return ranges.withColumn(BUCKET, F.spark_partition_id()).persist(StorageLevel.MEMORY_AND_DISK)


def with_preceding_rows(df: DataFrame, order: list[str], k: int, group_cols: list[str] | tuple = (),
                        bucket_col: str = BUCKET, flag: str = "_context") -> DataFrame:
    """Union in, for every (group, bucket), the ``k`` rows that precede it.

    The rows preceding bucket ``b`` in a group are the last ``k`` rows of the
    group's earlier buckets. Each bucket's last ``k`` rows (the tails) form a
    small table (``k`` rows per bucket); in that table, ordered, the ``k`` rows
    just before a bucket's first tail row are its predecessors, even when
    earlier buckets are empty or short. One window over the ordered tails
    finds, for each tail row, the buckets that start within its next ``k``
    rows. Copies carry the target bucket number and ``flag`` = true; the
    original rows carry ``flag`` = false.
    """
    group_cols = list(group_cols)
    by_bucket = Window.partitionBy(*group_cols, bucket_col).orderBy(*[F.col(c).desc() for c in order])
    tails = (df.withColumn("_r", F.row_number().over(by_bucket))
             .filter(F.col("_r") <= k).drop("_r"))
    # In the ordered tails, any other bucket among the next k rows starts within
    # those rows (a bucket's rows are contiguous), so this row precedes it.
    ahead = Window.partitionBy(*group_cols).orderBy(bucket_col, *order).rowsBetween(1, k)
    upcoming = F.collect_list(F.col(bucket_col)).over(ahead)
    copies = (tails.withColumn("_targets", F.array_distinct(F.filter(upcoming, lambda b: b != F.col(bucket_col))))
              .withColumn(bucket_col, F.explode("_targets"))
              .drop("_targets"))
    cols = df.columns
    return (df.withColumn(flag, F.lit(False))
            .unionByName(copies.select(*cols).withColumn(flag, F.lit(True))))


def sequence_positions(df: DataFrame, order: list, bucket_col: str = BUCKET,
                       name: str = "posicion") -> DataFrame:
    """Add ``name``: the 0-based position of each row in the whole order.

    A row's position is its rank inside its bucket plus the number of rows in
    all earlier buckets; the per-bucket counts are a small table.
    """
    counts = df.groupBy(bucket_col).agg(F.count("*").alias("_cnt"))
    offsets = counts.withColumn(
        "_off", F.coalesce(F.sum("_cnt").over(Window.orderBy(bucket_col).rowsBetween(Window.unboundedPreceding, -1)),
                           F.lit(0))).drop("_cnt")
    w = Window.partitionBy(bucket_col).orderBy(*order)
    ranked = df.withColumn("_rn", F.row_number().over(w) - 1)
    return (ranked.join(F.broadcast(offsets), bucket_col)
            .withColumn(name, (F.col("_rn") + F.col("_off")).cast("bigint"))
            .drop("_rn", "_off"))
