"""Personal data in texts: strict patterns, and a boosted-tree model for what they miss.

Emails, IP addresses, card and phone numbers that pass their checks are always
found. Besides, two loose generators propose number-like and address-like spans,
which may overlap. Boosted trees learn from format and context which proposals
resemble the checked finds, also written without their '+' or country code; a
threshold calibrated on held-back proposals then selects further spans. Everything runs as SQL expressions on each document.

The patterns contain no repeated group that could recurse, and every run of
characters is entered at its start only, so very long texts take linear time.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coopsense.llm.links import written

LOCAL = r"[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++\.[A-Za-z0-9-](?:[A-Za-z0-9.-](?<!\.\.))*(?<!\.)",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[0-9 -](?<![ -][ -])){15,}(?<=[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: A character without which a pattern cannot match; texts without it are not searched.
NEEDED = {"email": "@", "ip": ".", "phone": "+"}
GENERATORS = {
    "number": r"(?:\G|(?<![0-9]))[+(]?[0-9][0-9 ().-]{5,}(?<=[0-9).-])",
    "address": r"(?:\G|(?<=\s))[^\s@]++@[^\s@]++",
}
OTHER = "other"
CONTEXT = 24
#: Different cases that one task learns from.
CASES_PER_TASK = 100_000
#: What a phone number may lack in national form.
PREFIXES = (r"^\+", r"^\+[0-9]{1,3}[ .-]+")
#: Proposals ``c`` that are no personal data although no pattern says so: parts of tokens, dates, dotted numbers and what has too few or too many digits.
UNRELATED = (r"c.before rlike '[\\p{L}0-9_=/-]$' or c.after rlike '^[\\p{L}0-9_=/]' or c.value rlike '^[0-9]{4}-[0-9]{2}-[0-9]{2}|^[0-9]+([.][0-9]+)+$' "
             "or length(regexp_replace(c.value, '[^0-9]', '')) not between 7 and 19")
FEATURES = {
    "length": "length(c.value)",
    "digits": "length(regexp_replace(c.value, '[^0-9]', ''))",
    "letters": r"length(regexp_replace(c.value, '[^\\p{L}]', ''))",
    "dots": "length(c.value) - length(replace(c.value, '.', ''))",
    "blanks": "length(c.value) - length(replace(c.value, ' ', ''))",
    "plus": "cast(startswith(c.value, '+') as int)",
    "at": "cast(contains(c.value, '@') as int)",
    "joined_before": r"cast(c.before rlike '[\\p{L}0-9]$' as int)",
    "joined_after": r"cast(c.after rlike '^[\\p{L}0-9]' as int)",
    "named": "cast(lower(c.before) rlike '(mail|phone|tel|call|card|fax|contact)' as int)",
    "secret": "cast(lower(c.before) rlike '(key|token|secret|hash|id)' as int)",
}


def spans(text: Column, kind: str, pattern: str) -> Column:
    """All matches as ``(kind, start, end, value)`` in code points, leftmost first and without overlaps.

    The texts between matches give the positions: each match starts where the
    lengths so far add up to.
    """
    between, found = F.split(text, pattern), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    empty = F.expr("cast(array() as array<struct<kind: string, start: int, end: int, value: string>>)")
    start = F.struct(F.lit(0).alias("at"), empty.alias("spans"))

    def add(done: Column, match: Column) -> Column:
        begin = done["at"] + F.length(match["0"])
        end = begin + F.length(match["1"])
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), match["1"].alias("value")))).alias("spans"))

    pairs = F.zip_with(F.slice(between, F.lit(1), F.size(found)), found, lambda a, b: F.struct(a.alias("0"), b.alias("1")))
    worth = F.contains(text, F.lit(NEEDED[kind])) if kind in NEEDED else F.lit(True)
    return F.when(worth, F.aggregate(pairs, start, add, lambda done: done["spans"])).otherwise(empty)


def valid(kind: str, value: Column) -> Column:
    """The check that a match of its kind has to pass."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        parts = F.transform(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+(?=[0-9])", ""))
        return F.forall(parts, lambda p: (F.length(p) <= 3) & (F.substring(p, 1, 3).cast("int") <= 255))
    if kind == "card":
        return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)
    return F.length(digits).between(8, 15) if kind == "phone" else F.lit(True)


def checked_spans(text: Column) -> Column:
    """The finds of the strict patterns, by kind and then start."""
    passing = lambda kind: lambda s: valid(kind, s["value"])
    return F.concat(*(F.filter(spans(text, k, p), passing(k)) for k, p in PATTERNS.items()))


def proposed_spans(text: Column) -> Column:
    """What the loose generators propose, with the characters before and after."""
    return F.transform(F.concat(*(spans(text, k, p) for k, p in GENERATORS.items())), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"),
        F.substring(text, F.greatest(s["start"] - CONTEXT, F.lit(0)) + 1, F.least(s["start"], F.lit(CONTEXT))).alias("before"),
        F.substring(text, s["end"] + 1, F.lit(CONTEXT)).alias("after")))


def overlaps(span: Column, others: str) -> Column:
    """Whether a span shares a character with one of ``others``."""
    return F.exists(others, lambda s: (s["start"] < span["end"]) & (span["start"] < s["end"]))


def tree_expression(node, names: list[str]) -> str:
    """A fitted tree as nested SQL conditions."""
    if node.numDescendants() == 0:
        return f"{float(node.prediction())!r}D"
    split = node.split()
    left, right = (tree_expression(n, names) for n in (node.leftChild(), node.rightChild()))
    return f"if({names[split.featureIndex()]} <= {float(split.threshold())!r}D, {left}, {right})"


def fit_selection(found: DataFrame, trees: int = 20, precision: float = 0.95) -> str | None:
    """An SQL condition on a proposal ``c`` that selects it, or None if nothing can be learned.

    ``found`` has ``checked`` and ``proposed`` spans. Proposals that overlap a
    checked span are the positive cases, phone numbers also in national form, and
    ``UNRELATED`` ones the negative cases; nothing is learned from the others. All of them
    count: equal cases become one row with their number as its weight. A fifth, by a hash, is
    held back to calibrate the threshold:
    the lowest score from which on the share of positive cases is ``precision``.
    """
    proposals = found.select("checked", F.explode("proposed").alias("c")).withColumn("label", overlaps(F.col("c"), "checked")).where(F.col("label") | F.expr(UNRELATED))
    held = F.pmod(F.xxhash64("c.value", "c.before", "c.after"), F.lit(5)) == 0
    shorter = [F.col("c").withField("value", F.regexp_replace("c.value", prefix, "")) for prefix in PREFIXES]
    forms = F.when(F.col("label") & F.startswith("c.value", F.lit("+")), F.array("c", *shorter)).otherwise(F.array("c"))
    cases = proposals.select("label", held.alias("held"), F.explode(forms).alias("c")).select(
        F.col("label").cast("double").alias("label"), "held", *(F.expr(v).cast("double").alias(k) for k, v in FEATURES.items()))
    rows = written(cases.groupBy("held", "label", *FEATURES).agg(F.count("*").cast("double").alias("n")))
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    known = rows.where("not held")
    size = known.count()
    known = assembler.transform(known).repartition(size // CASES_PER_TASK + 1, *FEATURES).sortWithinPartitions(*FEATURES, "label")
    if known.select("label").distinct().count() < 2:
        return None
    # Spark places the cuts by a sample of the rows if they are more than the square of the bins.
    bins = max(32, math.isqrt(size) + 1)
    model = GBTClassifier(maxIter=trees, maxDepth=3, stepSize=0.3, seed=1, maxBins=bins, weightCol="n").fit(known)
    names = [f"({v})" for v in FEATURES.values()]
    score = " + ".join(f"{float(w)!r}D * {tree_expression(t._call_java('rootNode'), names)}" for t, w in zip(model.trees, model.treeWeights, strict=True))
    score = f"round({score}, 9)"  # sums of equal leaves may differ in the last digits
    by_name = score
    for k, v in FEATURES.items():
        by_name = by_name.replace(f"({v})", k)
    tried = rows.where("held").select(F.expr(by_name).alias("score"), "label", "n").groupBy("score").agg(F.sum(F.col("label") * F.col("n")).alias("hits"), F.sum("n").alias("n"))
    threshold, hits, n = None, 0, 0
    for row in tried.orderBy(F.desc("score")).collect():
        hits, n = hits + row["hits"], n + row["n"]
        if hits >= precision * n:
            threshold = row["score"]
    return None if threshold is None else f"{score} >= {threshold!r}D"


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, checked, selected`` of every row of ``docs(doc_id, text, ...)``.

    Both are arrays of ``(kind, start, end)`` with ``end`` exclusive. ``selected``
    holds the model's further spans, of kind ``other``, none overlapping a checked
    one. A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    found = written(docs.select("doc_id", checked_spans(text).alias("checked"), proposed_spans(text).alias("proposed")))
    condition = fit_selection(found)
    place = lambda kind: lambda s: F.struct((kind if kind is not None else s["kind"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    fresh = F.filter("proposed", lambda c: ~overlaps(c, "checked"))
    chosen = F.filter(fresh, lambda c: F.lit(False)) if condition is None else F.expr(f"filter(fresh, c -> {condition})")
    return found.withColumn("fresh", fresh).select(
        "doc_id", F.transform("checked", place(None)).alias("checked"), F.array_sort(F.transform(chosen, place(F.lit(OTHER)))).alias("selected"))


def redact(text: Column, found: Column) -> Column:
    """A text with every span of ``found`` replaced by its kind in brackets; where spans overlap, the first one counts."""
    ordered = F.array_sort(F.transform(found, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def cut(state: Column, s: Column) -> Column:
        before = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        return F.when(s["start"] < state["at"], state).otherwise(F.struct(s["end"].alias("at"), F.concat(state["done"], before, F.lit("["), s["kind"], F.lit("]")).alias("done")))

    return F.aggregate(ordered, begin, cut, lambda state: F.concat(state["done"], F.substring(text, state["at"] + 1, F.length(text))))
