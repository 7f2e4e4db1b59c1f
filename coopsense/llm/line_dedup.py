"""Removal of lines that repeat across documents, also with small changes.

Lines are compared in normal form: ASCII letters in lower case, every digit
alike, punctuation and white space one blank. Equal lines are one class. Classes
also link when their edit similarity is 0.9 or more:

* Each line has up to ``KEYS`` keys: the smallest hash among its ``SHINGLE``-byte
  shingles in each of as many bins. A key also holds where in the line the shingle
  stands and how long the line is, both roughly, so that common phrases do not
  bring all lines together.
* With each key goes a sketch of the letters on both sides of its shingle. Lines
  that share a key and resemble each other there are a pair.
* Only lines in a pair are read again, once each. Counts of letters rule out more
  pairs, as one edit changes them by two at most, and edit distances decide on the rest.

One occurrence of each connected group stays: the first by doc_id and line.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coopsense.llm import words
from coopsense.llm.links import PAIRS_PER_TASK, components, narrow, written
from coopsense.llm.near_duplicates import lists
from coopsense.session import ship_package, work_dir

SHINGLE, KEYS = 8, 12
#: Parts of a line that a key tells apart, the fewest bytes in one, and the ratio of lengths that a key tells apart.
PARTS, PART_BYTES, RATIO = 12, 20, 1.5
#: Shortest line, in bytes, of which a tenth is a whole edit.
SHORTEST = 10
#: Letters of the 16 around a shingle that may differ in a pair, and those that may if the pair shares no other key.
#: Short lines have fewer letters there, one on each side for so many bytes.
CHANGED, CHANGED_ALONE, LETTER_BYTES = 5, 3, 12
#: Similar lines of one key that a line is paired with before groups are known, and pairs that a task gathers.
PARTNERS, HELD_PAIRS = 8, 1_000_000
#: Bytes of text handled at once, so that the arrays stay in the processor's cache.
CHUNK = 1 << 18
#: Bytes as they are compared: punctuation and white space are blanks.
PLAIN = np.arange(256, dtype=np.uint8)
PLAIN[65:91] += 32
PLAIN[48:58] = 48
PLAIN[:33] = 32
PLAIN[words.PUNCTUATION] = 32
_NONE = np.uint64(2**64 - 1)
_PLACE = np.uint64(2**20 - 1)
#: Two bits for each letter; the most frequent ones share them as little as possible.
_LETTER = np.arange(256, dtype=np.uint64) & np.uint64(3)
_LETTER[list(b" etaoinsrhldcumfpgwybvkxjqz0")] = np.arange(28) % 4


def plain_lines(raw: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes as they are compared, with one blank for several, and where each line begins in them."""
    plain = PLAIN[raw]
    blank = plain == 32
    keep = ~blank
    keep[:-1] |= ~blank[1:]
    return plain[keep], np.concatenate([[0], np.cumsum(keep)])[cuts]


def line_keys(plain: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(line, key)`` of all lines: a key has a hash in its upper half and the sketch in its lower."""
    size = np.diff(at)
    padded = np.concatenate([np.zeros(8, np.uint8), plain, np.zeros(16, np.uint8)])
    data = padded.tobytes()
    eight = np.ndarray((len(plain),), np.uint64, data, 8, (1,))
    order = eight * words._BASE
    # The smallest of a bin is nearly always among the smallest of the line, so most shingles need no further look.
    share = np.where(size < SHORTEST, 0, np.minimum(1, 5 * KEYS / np.maximum(size, 1)))
    chosen = np.flatnonzero(order < np.repeat((share * (2.0**64 - 2**12)).astype(np.uint64), size))
    line = np.searchsorted(at, chosen, "right") - 1
    place = chosen - at[line]
    whole = place + SHINGLE <= size[line]
    chosen, line, place = chosen[whole], line[whole], place[whole]
    slot = ((words.mixed(eight[chosen]) & np.uint64(0xFFFFFFFF)) * np.uint64(KEYS) >> np.uint64(32)).astype(np.int64)
    least = np.full(len(size) * KEYS, _NONE)
    np.minimum.at(least, line * KEYS + slot, order[chosen] & ~_PLACE | np.minimum(place.astype(np.uint64), _PLACE))

    slot = np.flatnonzero(least != _NONE)
    line, place = slot // KEYS, (least[slot] & _PLACE).astype(np.int64)
    begin, long = at[line] + place, size[line]
    shingle = words.mixed(eight[begin])
    # Borders between parts and between lengths lie elsewhere for each shingle.
    where = (place / np.maximum(long / PARTS, PART_BYTES) + (shingle >> np.uint64(40)) / 2.0**24).astype(np.uint64)
    length = (np.log(long) / np.log(RATIO) + (shingle & np.uint64(0xFFFFFF)) / 2.0**24).astype(np.uint64)
    key = words.mixed(shingle + (where << np.uint64(8)) + length) & ~np.uint64(0xFFFFFFFF)
    for i in range(8):
        near = long > LETTER_BYTES * i
        before, after = near & (place > i), near & (place + SHINGLE + i < long)
        key |= np.where(before, _LETTER[padded[begin + 7 - i]], np.uint64(0)) << np.uint64(2 * i)
        key |= np.where(after, _LETTER[padded[begin + 8 + SHINGLE + i]], np.uint64(0)) << np.uint64(2 * i + 16)
    return line, key


def read_lines(texts: pa.Array) -> Iterator[tuple]:
    """For each part of ``texts``: its bytes, its cuts into lines, which of them have a word, and of those the text, number and two hashes."""
    at = 0
    for part in words.chunks(texts, CHUNK):
        raw, offsets = words.text_bytes(part)
        if len(raw):
            cuts = np.union1d(np.flatnonzero(raw == 10), offsets)  # a line's break opens the next one
            found, counts = words.word_hashes(raw, cuts, loose=True)
            ends = np.cumsum(counts)
            order = words.powers(int(counts.max(initial=0)) + 1)[0]
            place = np.arange(len(found)) - np.repeat(ends - counts, counts)
            sums = np.concatenate([np.zeros((2, 1), np.uint64), np.cumsum([found * order[place], words.mixed(found) * order[place]], axis=1)], axis=1)
            both = words.mixed(sums[:, ends] - sums[:, ends - counts]).view(np.int64)
            text = np.searchsorted(offsets, cuts[:-1], "right") - 1
            line = np.arange(len(text)) - np.searchsorted(cuts, offsets)[text] + (raw[offsets[text]] == 10)
            keep = counts > 0
            yield raw, cuts, keep, text[keep] + at, line[keep], both[:, keep]
        at += len(part)


def lines(docs: DataFrame) -> DataFrame:
    """``(doc_id, version, line, h1, h2)`` of each line that has a word."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for *_, text, line, both in read_lines(batch.column(2)):
                rows = pa.array(text)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(line.astype(np.int32)), *map(pa.array, both)],
                    ["doc_id", "version", "line", "h1", "h2"])

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), "text").where("doc_id is not null and text <> ''").mapInArrow(
        read, "doc_id long, version long, line int, h1 long, h2 long")


def similar_in_blocks(key: np.ndarray, group: np.ndarray, partners: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Pairs of places in sorted ``key`` with one hash, similar sketches and different groups, and how many letters differ.

    Each place is paired with the ``most`` nearest earlier ones; ``partners``
    counts all that it has.
    """
    block = key >> np.uint64(32)
    last = np.searchsorted(block, block, "right")
    pairs, size, left, step = [], 0, np.arange(len(key)), 1
    while len(left := left[left + step < last[left]]):
        apart = key[left] ^ key[left + step]
        apart = np.bitwise_count((apart | apart >> np.uint64(1)) & np.uint64(0x55555555))
        chosen = (apart <= CHANGED) & (group[left] != group[left + step])
        near, apart = left[chosen], apart[chosen]
        partners[near + step] += 1
        chosen = partners[near + step] <= most
        near = near[chosen]
        pairs.append((near, near + step, apart[chosen]))
        size, step = size + len(near), step + 1
        if size > HELD_PAIRS:
            yield tuple(map(np.concatenate, zip(*pairs)))
            pairs, size = [], 0
    if pairs:
        yield tuple(map(np.concatenate, zip(*pairs)))


def line_key_rows(docs: DataFrame) -> DataFrame:
    """``(key, id)`` of all lines, named by their first hash."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = np.zeros(0, np.int64)
            for raw, cuts, keep, *_, (ids, _) in read_lines(batch.column(0)):
                line, key = line_keys(*plain_lines(raw, cuts))
                ids, first = np.unique(ids, return_index=True)
                new = ~np.isin(ids, seen)
                seen = np.concatenate([seen, ids[new]])
                named, chosen = np.zeros(len(keep), np.int64), np.zeros(len(keep), bool)
                named[np.flatnonzero(keep)[first]], chosen[np.flatnonzero(keep)[first]] = ids, new
                yield pa.RecordBatch.from_arrays([pa.array(key[chosen[line]].view(np.int64)), pa.array(named[line[chosen[line]]])], ["key", "id"])

    return docs.select("text").where("doc_id is not null and text <> ''").mapInArrow(deal, "key long, id long")


def stored(df: DataFrame) -> DataFrame:
    """The same rows, written as Parquet in the shared folder; that takes far less room than a checkpoint."""
    folder = work_dir(df.sparkSession, "lines")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def meetings(keys: DataFrame, most: int) -> tuple[DataFrame, DataFrame]:
    """Pairs ``(a, b)`` of similar lines of ``keys(key, id[, group])`` from different groups, and crowded keys.

    A line is paired with ``most`` others of a key. Where it has more, all lines
    of that key with a similar one are in the second table, ``(key, id)``.
    """
    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            rows = np.stack([c.to_numpy() for c in batch.columns])
            if not rows.shape[1]:
                continue
            ready = int(np.searchsorted(rows[0] >> 32, rows[0, -1] >> 32))
            if ready or held and held[-1][0, -1] >> 32 != rows[0, 0] >> 32:
                yield from compared(np.concatenate([*held, rows[:, :ready]], axis=1))
                held = []
            held.append(rows[:, ready:])
        if held:
            yield from compared(np.concatenate(held, axis=1))

    def compared(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        rows = rows[:, np.append(True, (np.diff(rows) != 0).any(axis=0))]
        partners, first = np.zeros(rows.shape[1], np.int32), np.zeros(rows.shape[1], bool)
        for a, b, apart in similar_in_blocks(rows[0].view(np.uint64), rows[-1], partners, most):
            first[a] = True
            pairs = np.sort(rows[1][np.stack([a, b])], axis=0)
            yield pa.RecordBatch.from_arrays([*map(pa.array, pairs), pa.array(apart.astype(np.int64))], ["a", "b", "key"])
        crowded = np.isin(rows[0] >> 32, rows[0][partners > most] >> 32)
        left = rows[:, crowded & (first | (partners > 0))]
        yield pa.RecordBatch.from_arrays([pa.array(left[1]), pa.nulls(left.shape[1], pa.int64()), pa.array(left[0])], ["a", "b", "key"])

    met = stored(keys.repartition(F.shiftright("key", 32)).sortWithinPartitions("key", "id").mapInArrow(meet, "a long, b long, key long"))
    pairs = met.where("b is not null").groupBy("a", "b").agg(F.count("*").alias("n"), F.min("key").alias("apart"))
    return stored(pairs.where((F.col("n") > 1) | (F.col("apart") <= CHANGED_ALONE)).select("a", "b")), met.where("b is null").select("key", F.col("a").alias("id"))


def read_again(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``(id, item)`` of the lines in ``ids``: normal form, length and letter counts.

    A bitmap with some eight bits for each wanted line goes to all tasks, so that
    few other lines leave them. The counts are 16 numbers of 16 bits in four
    longs; all characters beyond ASCII count as one letter.
    """
    ids = stored(ids)
    bits = 64 * (ids.count() // 8 + 1)
    slot = F.pmod("id", F.lit(bits))
    table = np.zeros(bits // 64, np.int64)
    rows = ids.groupBy(F.floor(slot / 64).alias("at")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(id, {bits}L) % 64 as int))")).alias("bits")).toArrow()
    table[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast(table.view(np.uint64))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for raw, cuts, keep, *_, (names, _) in read_lines(batch.column(0)):
                at = names % bits
                names, first = np.unique(np.where(shared.value[at // 64] >> (at % 64).astype(np.uint64) & np.uint64(1), names, 0), return_index=True)
                wanted = np.flatnonzero(keep)[first[names != 0]]
                plain, at = plain_lines(raw, cuts)
                text = pa.StringArray.from_buffers(len(at) - 1, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(plain)).take(pa.array(wanted))
                size = np.diff(at)[wanted]
                line = np.repeat(np.arange(len(wanted)), size)
                letters = plain[np.arange(len(line)) + np.repeat(at[wanted] - (np.cumsum(size) - size), size)]
                spoken = ((letters & 0xC0) != 0x80) & (letters != 32)
                letter = np.where(letters < 128, letters & 15, 0)
                counts = np.bincount(line[spoken] * 16 + letter[spoken], minlength=16 * len(wanted)).reshape(-1, 16)
                marks = lists(np.minimum(counts, 65535).astype(np.uint16).view(np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(names[names != 0]), text, marks], ["id", "line", "counts"])

    found = docs.select("text").where("doc_id is not null and text <> ''").mapInArrow(read, "id long, line string, counts array<long>")
    line = F.lower(F.trim("line"))
    item = F.struct(line.alias("line"), F.length(line).alias("m0"), *(F.col("counts")[i].alias(f"m{i + 1}") for i in range(4)))
    return stored(found.join(ids, "id", "left_semi").dropDuplicates(["id"]).select("id", item.alias("item")))


def between_groups(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The ``pairs(a, b)`` whose lines are not in one of ``groups(id, component)`` already."""
    group = lambda x: groups.select(F.col("id").alias(x), F.col("component").alias(f"{x}_group"))
    placed = pairs.join(group("a"), "a", "left").join(group("b"), "b", "left")
    return stored(placed.where(F.col("a_group").isNull() | F.col("b_group").isNull() | (F.col("a_group") != F.col("b_group"))).select("a", "b"))


def similar_lines(docs: DataFrame, percent: int) -> DataFrame:
    """``(id, component)`` of the lines that are similar to others, by their first hash."""
    def alike(a: str, b: str) -> Column:
        letter = lambda x, i: F.shiftrightunsigned(F.col(f"{x}.m{1 + i // 4}"), 16 * (i % 4)).bitwiseAND(65535)
        changed = sum((F.abs(letter(a, i) - letter(b, i)) for i in range(16)), F.lit(0))
        return changed <= 2 * (1 + (100 - percent) / 100 * F.greatest(f"{a}.m0", f"{b}.m0"))

    same = lambda a, b: F.expr(f"levenshtein({a}.line, {b}.line, cast({100 - percent} * greatest({a}.m0, {b}.m0) div 100 as int)) >= 0")
    side = lambda x, value: items.select(F.col("id").alias(x), value.alias(f"{x}_item"))

    def likely(pairs: DataFrame) -> DataFrame:
        """Pairs that their letter counts do not rule out; no text travels for the others."""
        counts = F.struct(*(F.col(f"item.m{i}") for i in range(5)))
        return stored(pairs.join(side("a", counts), "a").join(side("b", counts), "b").where(alike("a_item", "b_item")).select("a", "b"))

    def links(pairs: DataFrame) -> DataFrame:
        line = F.struct("item.line", "item.m0")
        met = pairs.join(side("a", line), "a").repartition(pairs.count() // PAIRS_PER_TASK + 1, "b").join(side("b", line), "b")
        return stored(met.where(same("a_item", "b_item")).select("a", "b"))

    pairs, crowded = meetings(line_key_rows(docs), PARTNERS)
    items = read_again(docs, pairs.select(F.explode(F.array("a", "b")).alias("id")).unionByName(crowded.select("id")).distinct())
    # One partner joins most lines to their group. Of the other pairs, only those between groups are left to compare.
    pairs = likely(pairs)
    first = stored(pairs.groupBy("b").agg(F.min("a").alias("a")))
    found = links(first)
    groups = components(found)
    further = links(between_groups(pairs.join(first, ["a", "b"], "left_anti"), groups))
    if not further.isEmpty():
        groups = components(found.unionByName(further))
    if crowded.isEmpty():
        return groups
    # Most lines of a crowded key are in one group by now; those that are not meet all others.
    grouped = crowded.join(groups, "id", "left").select("key", "id", F.coalesce("component", "id").alias("group"))
    rest = links(likely(meetings(grouped, 2**31 - 1)[0]))
    return groups if rest.isEmpty() else components(rest.unionByName(groups.select(F.col("id").alias("a"), F.col("component").alias("b"))))


def dedup_lines(docs: DataFrame, percent: int = 90) -> DataFrame:
    """``docs`` without the lines that an earlier document, or an earlier line of the same one, has.

    Returns all columns and rows of ``docs``, with ``text`` shortened, and the
    number of lines taken out as ``lines_removed`` (in place of a column of that name). Lines without a word stay.
    Rows with a null text or doc_id stay as they are. Rows that repeat a
    document whole are one document, and all keep what it keeps.
    """
    ship_package(docs.sparkSession)
    groups = narrow(similar_lines(docs, percent).withColumnRenamed("id", "h1"))
    alone = F.when(F.col("component").isNull(), F.col("h2"))
    place = F.struct("doc_id", "version", "line")
    first = F.first(place).over(Window.partitionBy(F.coalesce("component", "h1"), alone).orderBy("doc_id", "version", "line"))
    extra = lines(docs).join(groups, "h1", "left").withColumn("first", first).where(place != F.col("first"))
    removed = written(extra.groupBy("doc_id", "version").agg(F.collect_set("line").alias("removed")))
    total = removed.agg(F.sum(F.size("removed"))).first()[0] or 0
    gone = narrow(removed, total).alias("gone")
    kept = docs.alias("docs")
    left = F.array_join(F.filter(F.split("docs.text", "\n"), lambda x, i: ~F.array_contains("gone.removed", i)), "\n")
    of_text = (F.col("docs.doc_id") == F.col("gone.doc_id")) & (F.xxhash64("docs.text") == F.col("gone.version"))
    return kept.join(gone, of_text, "left").select(
        *(F.when(F.col("gone.removed").isNull(), F.col("docs.text")).otherwise(left).alias("text") if c == "text" else F.col(f"docs.`{c}`")
          for c in docs.columns if c != "lines_removed"),
        F.coalesce(F.size("gone.removed"), F.lit(0)).alias("lines_removed"))
