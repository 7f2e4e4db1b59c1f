"""Words that repeat periodically, as in generated loops: "buy now buy now buy now buy now".

A run is a stretch of consecutive words with smallest period ``q`` (words ``q``
apart are equal), at least ``max(6, 4 q)`` words long, that no neighbouring word
extends. Each of its words occurs in it four times or more. So a word that
occurs less often within a segment is in no run of that segment and splits it;
smaller segments make further words too rare, until nothing changes. Prose
falls apart in a few passes, and only what survives is scanned for lags.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from coopsense.llm.words import chunks, mixed, text_bytes, word_hashes
from coopsense.session import ship_package

#: A run has this many words at least, and this many periods.
WORDS, PERIODS = 6, 4


def surviving_segments(words: np.ndarray, counts: np.ndarray) -> list[tuple[int, int]]:
    """``(start, end)`` of the stretches, none across texts, in which every word occurs ``PERIODS`` times or more.

    ``words`` holds the word hashes of all texts, ``counts`` each text's number
    of words. All segments are split at once, pass by pass.
    """
    at = np.arange(len(words))
    segment = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    found = []
    while len(at):
        _, which, often = np.unique(mixed(words[at] + segment * np.uint64(0x9E3779B97F4A7C15)), return_inverse=True, return_counts=True)
        frequent = often[which] >= PERIODS
        # A segment without a rare word is stable.
        cuts = np.flatnonzero(np.concatenate([[True], segment[1:] != segment[:-1], [True]]))
        stable = np.logical_and.reduceat(frequent, cuts[:-1])
        found += [(int(at[a]), int(at[b - 1]) + 1) for a, b in zip(cuts[:-1][stable], cuts[1:][stable], strict=True)]
        left = frequent & ~np.repeat(stable, np.diff(cuts))
        at, old = at[left], segment[left]
        if len(at):
            begins = np.concatenate([[True], (np.diff(at) > 1) | (old[1:] != old[:-1])])
            number = np.cumsum(begins) - 1
            long = np.bincount(number)[number] >= WORDS
            at, segment = at[long], number[long].astype(np.uint64)
    return found


def block_names(words: np.ndarray) -> list[np.ndarray]:
    """For each ``j``, numbers that are equal at two places where the next ``2 ** j`` words are equal."""
    names = [np.unique(words, return_inverse=True)[1]]
    while PERIODS << len(names) <= len(words):
        last, step = names[-1], 1 << len(names) - 1
        names.append(np.unique(last[:-step] * np.int64(len(words) + 1) + last[step:], return_inverse=True)[1])
    return names


def runs_in(words: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run in one segment, by start and period.

    Lags are scanned in octaves. A run with a period from ``Q`` to ``2 Q - 1``
    covers two neighbouring blocks of ``Q`` words, at multiples of ``Q``, that
    both recur one period later. So only those blocks are compared with what
    follows ``Q`` to ``2 Q - 1`` words on, which takes one comparison a word and
    octave. A match is extended both ways by ever smaller blocks.
    """
    n, names = len(words), block_names(words)
    found: dict[tuple[int, int], int] = {}
    for j, name in enumerate(names):
        size = 1 << j
        blocks = np.arange(0, n - 2 * size + 1, size)
        later = blocks[:, None] + np.arange(size, 2 * size)
        same = name[np.minimum(later, len(name) - 1)] == name[blocks][:, None]
        same &= later < len(name)
        same[:-1] &= same[1:]
        same[-1] = False
        same[1:] &= ~same[:-1]  # the same lag at the block before is the same run
        block, lag = np.nonzero(same)
        lag += size
        end, start = blocks[block], blocks[block]
        for k in range(len(names) - 1, -1, -1):
            step = 1 << k
            for _ in range(PERIODS * 2 if k == len(names) - 1 else 1):  # the largest blocks fit in a few times
                fits = end + lag + step <= n
                end = end + step * (fits & (names[k][np.where(fits, end, 0)] == names[k][np.where(fits, end + lag, 0)]))
                fits = start >= step
                start = start - step * (fits & (names[k][np.where(fits, start - step, 0)] == names[k][np.where(fits, start - step + lag, 0)]))
        end += lag
        for s, e, q in zip(start.tolist(), end.tolist(), lag.tolist(), strict=True):
            if e - s >= max(WORDS, PERIODS * q):
                found[s, e] = min(q, found.get((s, e), q))  # a multiple of the period spans the same words
    return sorted((s, e - s, q) for (s, e), q in found.items())


def find_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` of every row.

    ``runs`` lists ``start`` (a word number, from 0), ``length`` and ``period``
    by start, then period. ``collapsed`` is the text with each run cut down to
    its first period, words joined by one space. Words are what ASCII white
    space separates. A null or empty text has no runs and collapses to an empty
    one; repeated rows each get a result; other columns are ignored. A text of
    any length is searched whole, in memory that grows with it.
    """
    ship_package(docs.sparkSession)

    def results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
        for batch in batches:
            done = 0
            for texts in chunks(batch.column(1)):
                raw, offsets = text_bytes(texts)
                words, counts = word_hashes(raw, offsets)
                begins = np.concatenate([[0], np.cumsum(counts)])
                runs: dict[int, list[tuple[int, int, int]]] = {}
                for start, end in surviving_segments(words, counts):
                    doc = int(np.searchsorted(begins, start, "right")) - 1
                    runs.setdefault(doc, []).extend((start - int(begins[doc]) + s, length, q) for s, length, q in runs_in(words[start:end]))
                data, collapsed = raw.tobytes(), []
                for doc in range(len(texts)):
                    kept = data[offsets[doc]:offsets[doc + 1]].split()
                    if runs.get(doc):
                        runs[doc].sort(key=lambda r: (r[0], r[2]))
                        keep = np.ones(len(kept), bool)
                        for start, length, period in runs[doc]:
                            keep[start + period:start + length] = False
                        kept = compress(kept, keep)
                    collapsed.append(b" ".join(kept))
                listed = [[dict(zip(("start", "length", "period"), r, strict=True)) for r in runs.get(doc, ())] for doc in range(len(texts))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(done, len(texts)), pa.array(counts, pa.int64()), pa.array(listed, kind), pa.array(collapsed, pa.binary()).cast(pa.string())],
                    ["doc_id", "n_words", "runs", "collapsed"])
                done += len(texts)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.selectExpr("doc_id", "cast(text as string) text").mapInArrow(
        results, f"doc_id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
