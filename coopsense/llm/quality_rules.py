"""Quality rules with a ledger of failure bits.

Every rule is evaluated once per document and leaves its bit in ``failed_rules``
beside the measurements it used. A policy is a versioned set of rules: applying
or changing one reads the ledger only, never the texts.
"""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coopsense.session import ship_package

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
WINDOW = 5

#: Each rule's name and failing condition; the position is the rule's bit, so new rules go last.
RULES = {
    "too_few_words": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 20 * n_words",
    "few_letters": "2 * n_letters < word_chars",
}
#: Versioned policies; a published version never changes.
POLICIES = {
    "base": ("too_few_words", "repeated_passages"),
    "prose-1": tuple(RULES),
}


def measure(text: str | None) -> tuple[int, ...]:
    """Words, their code points, symbols, repeated lines, words in repeated windows, lines with a word, and letters."""
    found = (text or "").encode(errors="surrogatepass").split()
    if not found:
        return 0, 0, sum(map((text or "").count, SYMBOLS)), 0, 0, 0, 0
    rows = [line for line in text.split("\n") if line.strip(SPACES)]
    repeats = 0
    windows = list(zip(*(found[i:] for i in range(WINDOW)), strict=False))
    if len(set(windows)) < len(windows):
        often, end = Counter(windows), 0
        for i, window in enumerate(windows):
            if often[window] > 1:
                repeats += i + WINDOW - max(i, end)
                end = i + WINDOW
    spaces = sum(map(text.count, SPACES))
    plain = text if text.isascii() else text.encode("ascii", "replace").decode()
    marks = len(plain) - len(plain.translate(NOT_LETTERS))
    return len(found), len(text) - spaces, sum(map(text.count, SYMBOLS)), len(rows) - len(set(rows)), repeats, len(rows), len(text) - marks


#: ASCII characters that are no letters; "?" stands for the characters beyond ASCII here and counts as one.
NOT_LETTERS = {i: None for i in range(128) if not chr(i).isalpha() and chr(i) != "?"}


def ledger(docs: DataFrame) -> DataFrame:
    """``doc_id``, the measurements and ``failed_rules`` (one bit for each rule) of every row; a null text has no words."""
    ship_package(docs.sparkSession)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letters"]

    @F.pandas_udf(", ".join(f"{n} long" for n in names))
    def measured(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure(t) for t in texts], columns=names)

    bits = [F.when(F.expr(condition), F.lit(1 << i)).otherwise(0).cast("long") for i, condition in enumerate(RULES.values())]
    return docs.select("doc_id", measured("text").alias("m")).select("doc_id", "m.*").withColumn("failed_rules", sum(bits[1:], bits[0]))


def mask(policy: str) -> int:
    """The bits of a policy's rules."""
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def passes(policy: str) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failed_rules").bitwiseAND(F.lit(mask(policy))) == 0


def ablation(rows: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that only it rejects.

    Documents are first counted by their masked bits, so what follows has as many
    rows as there are combinations of failures.
    """
    patterns = rows.groupBy(F.col("failed_rules").bitwiseAND(F.lit(mask(policy))).alias("bits")).count()
    rules = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(1 << list(RULES).index(r)).cast("long").alias("bit")) for r in POLICIES[policy])))
    held = patterns.select("bits", "count", rules.alias("r")).select("bits", "count", "r.*")
    fails = F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("count")).otherwise(0)
    return held.groupBy("rule").agg(F.sum(fails).alias("failed"), F.sum(F.when(F.col("bits") == F.col("bit"), F.col("count")).otherwise(0)).alias("failed_alone"))
