"""Mixing of sources to target weights along a time-varying curriculum.

A source's target is its share of all words by weight, at most ``MOST_PASSES``
times what it has; what it cannot take goes to the others by weight. Its weight
may rise or fall over the training run. The integral of that schedule says how
many of its words are due by any moment; inverting it gives each document the
moment at which it is due, and sorting by that position gives the mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from coopsense.llm.links import narrow, written

MOST_PASSES = 3
#: Documents of one source that are put in order together.
BUCKET_ROWS = 20_000
WORD = r"[^\x20\x09-\x0D]+"
#: Place between a word and the white space after it.
WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


def source_targets(sizes: DataFrame, weights: DataFrame) -> DataFrame:
    """``(source, source_size, weight, slope, target)`` from word counts and ``weights(source, weight, slope)``.

    A source is full once the common level (words per unit of weight) reaches
    ``MOST_PASSES`` times its words per weight. Going through the sources in the
    order in which they fill gives that level; there is one row per source here.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    named = totals.join(weights, totals.source.eqNullSafe(weights.source)).select(totals.source, "source_size", "weight", "slope")
    everything = Window.partitionBy()
    filling = everything.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    most = MOST_PASSES * F.col("source_size")
    before = F.coalesce(F.sum(most).over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    level = (F.sum("source_size").over(everything) - before) / F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    reached = named.withColumn("level", level).withColumn("open", F.col("level") * F.col("weight") <= most)
    final = F.min(F.when(F.col("open"), F.struct(F.col("source_size") / F.col("weight"), F.col("level").alias("level")))).over(everything)["level"]
    return reached.withColumn("target", F.least(most.cast("double"), F.coalesce(final * F.col("weight"), most.cast("double")))).drop("level", "open")


def due_at(share: Column, slope: Column) -> Column:
    """Moment of the run, 0 to 1, by which ``share`` of a source's words are due.

    The weight goes in a line from ``1 + slope`` times its mean to ``1 - slope``
    times, so ``t + slope * (t - t * t)`` of the words are due by ``t``; this is
    the root of that equation, in the form that also holds for slope 0.
    """
    below = 1 + slope + F.sqrt(F.greatest((1 + slope) * (1 + slope) - 4 * slope * share, F.lit(0.0)))
    return F.when(below == 0, 0.0).otherwise(F.least(2 * share / below, F.lit(1.0)))


def mixed(docs: DataFrame, weights: DataFrame) -> DataFrame:
    """``doc_id, version, source, size, source_size, target, taken, passes, position`` of every document.

    ``docs(doc_id, text, source)``; ``weights(source, weight, slope)`` has one row
    for each source, null included, with a positive weight and a slope from -1 to
    1. ``size`` counts words (null text: 0). ``taken`` is the words that the mix
    takes over all passes; the last document of a source's last pass is cut where
    the target is reached, so a source's taken words equal its target but for
    rounding. ``passes`` holds ``(position, words)`` of each time the document is
    used; ``position`` is the first, null if it is not used. The order within a
    source is a hash of doc_id and text, so reruns agree; repeated rows are
    documents of their own. ``version`` is the hash of the text.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = written(docs.select("doc_id", F.xxhash64("text").alias("version"), "source", size.alias("size")))
    targets = source_targets(sizes, weights)
    number = F.greatest(F.lit(1), F.ceil(F.lit(sizes.count() / BUCKET_ROWS)))
    place = F.xxhash64("doc_id", "version")
    dealt = sizes.withColumns({"place": place, "bucket": F.pmod(F.shiftrightunsigned(place, 20), number)})
    parts = dealt.groupBy("source", "bucket").agg(F.sum("size").alias("part"))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(F.col("source").alias("s"), F.col("bucket").alias("b"), F.coalesce(F.sum("part").over(earlier), F.lit(0)).alias("start"))
    starts = starts.join(targets, starts.s.eqNullSafe(targets.source)).drop("source")
    inside = Window.partitionBy("source", "bucket").orderBy("place", "doc_id", "version").rowsBetween(Window.unboundedPreceding, -1)
    ordered = dealt.withColumn("offset", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    placed = ordered.join(starts, ordered.source.eqNullSafe(starts.s) & (ordered.bucket == starts.b)).withColumn("offset", F.col("offset") + F.col("start"))

    def one_pass(n: Column) -> Column:
        begin = F.col("offset") + n * F.col("source_size")
        words = F.greatest(F.least(F.round("target").cast("long") - begin, F.col("size")), F.lit(0))
        share = F.when(F.col("target") > 0, F.least(begin / F.col("target"), F.lit(1.0))).otherwise(0.0)
        return F.struct(due_at(share, F.col("slope")).alias("position"), words.alias("words"))

    passes = F.filter(F.transform(F.sequence(F.lit(0), F.lit(MOST_PASSES - 1)), one_pass), lambda p: p["words"] > 0)
    taken = F.aggregate("passes", F.lit(0).cast("long"), lambda total, p: total + p["words"])
    return (placed.withColumn("passes", passes)
            .select("doc_id", "version", "source", "size", "source_size", "target", taken.alias("taken"), "passes", F.get("passes", F.lit(0))["position"].alias("position")))


def mixed_documents(docs: DataFrame, weights: DataFrame) -> DataFrame:
    """The documents in training order, one row for each pass, with the columns of ``docs``.

    A document that the target cuts short keeps its first words. Documents
    without words are not used. Rows that repeat one whole are all used where it
    is. Rows are range-sorted by position.
    """
    plan = mixed(docs, weights).dropDuplicates(["doc_id", "version", "source"]).select(
        F.col("doc_id").alias("_id"), F.col("version").alias("_version"), F.col("source").alias("_source"), F.col("size").alias("_size"), F.explode("passes").alias("_pass"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_version")) & F.col("source").eqNullSafe(F.col("_source"))
    begun = F.concat_ws("", F.slice(F.split("text", WORD_END), F.lit(1), F.col("_pass.words").cast("int")))
    text = F.when(F.col("_pass.words") < F.col("_size"), begun).otherwise(F.col("text"))
    kept = {"text": text} | ({"n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {})
    return (docs.join(narrow(plan), same).select(F.col("_pass.position").alias("_position"), *(kept.get(c, F.col(f"`{c}`")).alias(c) for c in docs.columns))
            .orderBy("_position", "doc_id").drop("_position"))


def ranked_weights(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), slopes: tuple[float, ...] = (-0.5, 0.0, 0.5)) -> DataFrame:
    """Weights and slopes dealt in turn to the sources, in code point order with null last."""
    rank = F.row_number().over(Window.partitionBy().orderBy(F.col("source").asc_nulls_last())) - 1
    turn = lambda values: F.element_at(F.array(*(F.lit(float(v)) for v in values)), (F.pmod(rank, F.lit(len(values))) + 1).cast("int"))
    return docs.select("source").distinct().select("source", turn(weights).alias("weight"), turn(slopes).alias("slope"))
