"""Alignment of two tokenizers over the same texts: byte-level BPE (A) and SentencePiece (B).

Each tokenizer gives a sparse incidence matrix of its tokens and the text's
bytes. The product of A's matrix with B's transposed one links every two tokens
that share bytes. Where tokens of both end, the text falls into groups; products
with the bytes' group incidence tell which tokens share a group. The matrices
are kept in CSR form and multiplied row by row (Gustavson's method).

Neither tokenizer joins anything across the blank before a word, so texts are
cut there and each distinct part is aligned once per worker.

Counts over the whole corpus come second: links per pair of ids. The pairs with
most links, up to a fixed number, travel to every worker; the others, which are
rare and so never a hot key, are joined.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import chain, filterfalse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coopsense.llm.words import chunks, text_bytes
from coopsense.session import ship_package, work_dir

#: A part starts at a blank or line break and goes on to the next one that follows anything but white space (which \x1c-\x1f are not).
PART = re.compile(r"[ \n][^\S\x1c-\x1f]*+(?:[\S\x1c-\x1f]++(?:[^\S\x1c-\x1f \n][^\S\x1c-\x1f]*+)?+)*+")
#: A piece that goes across the start of a part.
ACROSS = re.compile(r"[\S\x1c-\x1f][ \n]|^ \n")
BLANK = "▁"
#: Distinct parts that a worker remembers before it starts anew (some 300 bytes each), and bytes of text aligned at once.
REMEMBERED, AT_ONCE = 300_000, 1 << 20
#: Parts that are encoded as one text.
JOINED = 64
#: Most id pairs whose counts are sent to every worker (16 bytes each).
FREQUENT = 1_000_000

#: A sparse matrix: where each row begins, and the columns of its entries (all of them 1).
Matrix = tuple[np.ndarray, np.ndarray]


def spans(begins: np.ndarray, widths: np.ndarray) -> np.ndarray:
    """The numbers ``begin, begin + 1, ...`` of all ranges, one range after the other."""
    return np.arange(widths.sum()) + np.repeat(begins - (np.cumsum(widths) - widths), widths)


def transposed(matrix: Matrix, columns: int) -> Matrix:
    """The matrix with rows and columns exchanged."""
    begins, entries = matrix
    rows = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
    return np.concatenate([[0], np.cumsum(np.bincount(entries, minlength=columns))]), rows[np.argsort(entries, kind="stable")]


def product(left: Matrix, right: Matrix, columns: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and value of the non-zero entries of ``left`` times ``right``, in order.

    For each row of ``left``, the rows of ``right`` that its entries name are added up.
    """
    widths = np.diff(right[0])[left[1]]
    rows = np.repeat(np.repeat(np.arange(len(left[0]) - 1), np.diff(left[0])), widths)
    codes = np.sort(rows * np.int64(columns) + right[1][spans(right[0][left[1]], widths)], kind="stable")
    first = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]])) if len(codes) else np.zeros(0, np.int64)
    return *np.divmod(codes[first], columns), np.diff(np.append(first, len(codes)))


def joined(texts: pa.Array, counts: np.ndarray) -> pa.Array:
    """The texts, so many at a time put together as one."""
    raw, offsets = text_bytes(texts)
    ends = offsets[np.concatenate([[0], np.cumsum(counts)])].astype(np.int32)
    return pa.StringArray.from_buffers(len(counts), pa.py_buffer(ends), pa.py_buffer(raw))


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: itself where it is printable, else one from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenAligner:
    """Both tokenizers, built anew in each worker from the contents of their files."""

    def __init__(self, vocabulary: str, model: bytes):
        self.vocabulary, self.model = vocabulary, model

    def __reduce__(self):
        return TokenAligner, (self.vocabulary, self.model)

    @cached_property
    def encoders(self):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import sentencepiece
        import tokenizers

        a = tokenizers.Tokenizer.from_str(self.vocabulary)
        a.encode_special_tokens = True
        return a, sentencepiece.SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def tokens(self) -> tuple[list[bytes], list[bytes]]:
        """The bytes that each id of A and of B stands for."""
        a, b = self.encoders
        alphabet, entries = byte_alphabet(), json.loads(self.vocabulary)["model"]["vocab"]
        texts_a = [b""] * a.get_vocab_size()
        for entry, i in entries.items():
            texts_a[i] = bytes(alphabet[c] for c in entry) if alphabet.keys() >= set(entry) else entry.encode()
        texts_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace(BLANK, " ").encode() for i in range(b.get_piece_size())]
        self.divisible = not any(ACROSS.search(t.decode(errors="ignore")) for t in texts_b)
        self.widths = [np.array(list(map(len, texts)), np.int64) for texts in (texts_a, texts_b)]
        return texts_a, texts_b

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of texts that begin with white space. B puts a blank first by itself."""
        a, b = self.encoders
        ids_a = [e.ids for e in a.encode_batch_fast(texts, add_special_tokens=False)]
        ids_b = b.encode([t[1:] if t[0] == " " else t for t in texts], num_threads=1)
        blank = b.piece_to_id(BLANK)
        return ids_a, [[blank] if t == " " else ids[1:] if t[0] != " " and ids[:1] == [blank] else ids for t, ids in zip(texts, ids_b, strict=True)]

    def encode_parts(self, parts: list[str]) -> tuple[list[str], int, list[np.ndarray]]:
        """The parts in a new order, how many of them both tokenizers give back exactly (these come first), and the ids of those.

        Parts are encoded many at once, joined to one text. Those that end in
        white space, which would run on into the next part, stay alone, and so
        do all parts of a text that is not given back.
        """
        exact, flat = [], ([], [])

        def keep(texts: list[list[str]]) -> list[str]:
            """Take over the texts that both give back; returns the parts of the others."""
            left, whole = [], ["".join(text) for text in texts]
            for text, data, *ids in zip(texts, map(str.encode, whole), *self.encode(whole), strict=True):
                if any(b"".join(map(known.__getitem__, side)) != data for known, side in zip(self.tokens, ids, strict=True)):
                    left += text
                    continue
                exact.extend(text)
                for side, new in zip(flat, ids, strict=True):
                    side += new
            return left

        firm = [p for p in parts if self.divisible and not p[-1].isspace()]
        alone = [p for p in parts if not self.divisible or p[-1].isspace()]
        left = keep([firm[i:i + JOINED] for i in range(0, len(firm), JOINED)])
        left = keep([[p] for p in alone + left])
        return exact + left, len(exact), [np.array(side, np.int64) for side in flat]

    @cached_property
    def numbers(self) -> pa.Array:
        """Every id as text, followed by each of the marks between tokens, sides and groups."""
        return pa.array([f"{i}{mark}" for i in range(max(map(len, self.tokens))) for mark in ",|;"], pa.string())

    def forget(self) -> None:
        """Start with no known parts."""
        self.codes: dict[str, int] = {}
        self.listed = pa.array([], pa.string())
        #: By part: tokens of A, tokens of B, groups, links, links within groups, and whether the tokens' bytes differ from the text.
        self.figures = np.zeros((0, 6), np.int64)
        self.links: Matrix = np.zeros(1, np.int64), np.zeros(0, np.int64)

    def learn(self, parts: list[str]) -> None:
        """Align distinct new parts, all in one pair of matrices."""
        parts, exact, flat = self.encode_parts(parts)
        lengths = np.fromiter((len(p.encode()) for p in parts), np.int64, len(parts))
        differ = np.arange(len(parts)) >= exact
        lengths[differ] = 0
        size = int(lengths.sum())
        ends = [np.cumsum(widths[side]) for side, widths in zip(flat, self.widths, strict=True)]
        a, b = ((np.concatenate([[0], e]).astype(np.int64), np.arange(size)) for e in ends)

        token_a, token_b, _ = product(a, transposed(b, size), max(1, len(flat[1])))
        common = np.zeros((2, size + 1), bool)
        for side, end in zip(common, ends, strict=True):
            side[end] = True
        common = common.all(axis=0)
        cuts = np.flatnonzero(common)
        group_of_byte = np.arange(size + 1), np.cumsum(common[:-1])
        group_a, group_b = (product(side, group_of_byte, max(1, len(cuts)))[1] for side in (a, b))
        sizes_a, sizes_b = (np.bincount(g, minlength=len(cuts)) for g in (group_a, group_b))

        part_of_byte = np.repeat(np.arange(len(parts)), lengths)
        part_of = lambda end: part_of_byte[end - 1]
        per_part = lambda where, weights=None: np.bincount(where, weights, minlength=len(parts)).astype(np.int64)
        part_of_link = part_of(ends[0][token_a])
        new = [per_part(part_of(ends[0])), per_part(part_of(ends[1])), per_part(part_of(cuts)), per_part(part_of_link), per_part(part_of(cuts), sizes_a * sizes_b), differ]
        pairs = flat[0][token_a] * np.int64(len(self.tokens[1])) + flat[1][token_b]

        # Each group lists its tokens of A, then those of B; what follows a token shows where its side of the group ends.
        at_a, at_b = (np.concatenate([[0], np.cumsum(x)]) for x in (sizes_a, sizes_b))
        listed = np.zeros(len(flat[0]) + len(flat[1]), np.int64)
        for ids, place, last, mark in ((flat[0], np.arange(len(flat[0])) + at_b[group_a], at_a[1:] - 1, 1), (flat[1], np.arange(len(flat[1])) + at_a[group_b + 1], at_b[1:] - 1, 2)):
            follows = np.zeros(len(ids), np.int64)
            follows[last] = mark
            listed[place] = 3 * ids + follows
        self.listed = pa.concat_arrays([self.listed, joined(self.numbers.take(pa.array(listed)), new[0] + new[1])])
        self.codes |= zip(parts, range(len(self.codes), len(self.codes) + len(parts)), strict=True)
        self.figures = np.concatenate([self.figures, np.stack(new, axis=1)])
        self.links = np.concatenate([self.links[0], self.links[0][-1] + np.cumsum(new[3])]), np.concatenate([self.links[1], pairs])

    def align(self, texts: list[str | None]) -> pa.RecordBatch:
        """One row a text: its figures, its groups, and how many of its links hold which pair of ids."""
        if not hasattr(self, "codes") or len(self.codes) > REMEMBERED:
            self.forget()
        _ = self.tokens
        cut = PART.findall if self.divisible else lambda text: [text]
        parts = [cut(" " + text) if text else [] for text in texts]
        counts = np.fromiter(map(len, parts), np.int64, len(parts))
        parts = list(chain.from_iterable(parts))
        if new := list(dict.fromkeys(filterfalse(self.codes.__contains__, parts))):
            self.learn(new)
        codes = np.fromiter(map(self.codes.__getitem__, parts), np.int64, len(parts))
        row = np.repeat(np.arange(len(texts)), counts)
        figures = np.stack([np.bincount(row, self.figures[codes, k], len(texts)) for k in range(6)], axis=1).astype(np.int64)
        figures[figures[:, 5] > 0] = 0

        # Row products once more: texts by parts, times parts by id pairs.
        held = figures[row, 0] > 0
        row, codes = row[held], codes[held]
        pairs_from, pairs = self.links
        widths = np.diff(pairs_from)[codes]
        all_pairs = len(self.tokens[0]) * len(self.tokens[1])
        linked, times = np.unique(np.repeat(row * all_pairs, widths) + pairs[spans(pairs_from[codes], widths)], return_counts=True)
        text, pair = np.divmod(linked, all_pairs)
        ends = pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32())
        groups = pc.ascii_rtrim(joined(self.listed.take(pa.array(codes)), np.bincount(row, minlength=len(texts))), ";")
        return pa.RecordBatch.from_arrays(
            [*(pa.array(figures[:, k]) for k in range(5)), groups,
             pa.ListArray.from_arrays(ends, pa.array(pair)), pa.ListArray.from_arrays(ends, pa.array(times, pa.int64()))],
            ["n_a", "n_b", "n_groups", "n_links", "n_group_links", "groups", "pairs", "pair_links"])


def load(vocabulary_path: str, model_path: str) -> TokenAligner:
    """The aligner of a byte-level ``.json`` tokenizer (A) and a SentencePiece ``.model`` (B), files that the driver can read."""
    with open(vocabulary_path, encoding="utf-8") as vocabulary, open(model_path, "rb") as model:
        return TokenAligner(vocabulary.read(), model.read())


def align(docs: DataFrame, aligner: TokenAligner) -> DataFrame:
    """``doc_id``, figures, ``groups``, ``pairs`` and ``pair_links`` of every row.

    Both tokenizers see a blank and the text. ``groups`` lists the ids between
    common token ends, as ``a1,a2|b1;a3|b2,b3``. ``n_links`` counts token pairs
    that share bytes, ``n_group_links`` those that share a group (a group names
    its members once, as its pairs may be very many). ``pairs`` holds each
    linked pair of ids as ``a * size of B + b``, ``pair_links`` its links.

    A text that is null, empty, or not given back exactly by the tokens of both
    has zeros and empty lists. Repeated rows each get a result; other columns
    are ignored. Texts are aligned whole, in memory that grows with the longest.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(aligner)

    def results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in chunks(batch.column(1), AT_ONCE):
                found = shared.value.align(texts.to_pylist())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(done, len(texts)), *found.columns], ["doc_id", *found.schema.names])
                done += len(texts)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.selectExpr("doc_id", "cast(text as string) text").mapInArrow(
        results, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_group_links long, groups string, pairs array<long>, pair_links array<long>")


def flat_lists(column: pa.Array) -> np.ndarray:
    """All values of a column of lists without nulls."""
    return column.flatten().to_numpy(zero_copy_only=False)


def pair_counts(aligned: DataFrame, size_b: int) -> DataFrame:
    """``pair, links, best``: the links of each pair of ids over all rows, and whether no other pair of its B id has more."""
    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, which = np.unique(flat_lists(batch.column(0)), return_inverse=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs, pa.int64()), pa.array(np.bincount(which, flat_lists(batch.column(1)), len(pairs)).astype(np.int64))], ["pair", "links"])

    counts = aligned.select("pairs", "pair_links").mapInArrow(totals, "pair long, links long").groupBy("pair").agg(F.sum("links").alias("links"))
    counts = counts.withColumn("b", F.col("pair") % size_b)
    highest = counts.groupBy("b").agg(F.max("links").alias("highest"))
    return counts.join(highest, "b").select("pair", "links", (F.col("links") == F.col("highest")).alias("best"))


def with_link_counts(aligned: DataFrame, aligner: TokenAligner, frequent: int = FREQUENT) -> DataFrame:
    """The rows of ``align`` with ``n_best`` and ``count_sum`` in place of the lists of pairs.

    A pair's count is its number of links in all rows. ``count_sum`` adds up the
    counts of a row's links, ``n_best`` counts those whose pair has its B id's
    highest count, ties included. The counts of at most ``frequent`` pairs are
    sent to all workers.
    """
    spark = aligned.sparkSession
    ship_package(spark)
    folder = work_dir(spark, "token_alignment")
    aligned.withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    pair_counts(texts, aligner.encoders[1].get_piece_size()).write.parquet(f"{folder}/pairs")
    counts = spark.read.parquet(f"{folder}/pairs")

    # The fewest links, a power of two, that leaves at most ``frequent`` pairs.
    least, room = 63, frequent
    for level, n in counts.groupBy(F.floor(F.log2("links")).cast("int").alias("level")).count().orderBy(F.desc("level")).collect():
        room -= n
        if room < 0:
            break
        least = level
    table = counts.where(F.floor(F.log2("links")) >= least).toArrow().sort_by("pair")
    shared = spark.sparkContext.broadcast(tuple(table.column(c).to_numpy() for c in ("pair", "links", "best")))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, links, best = shared.value
        for batch in batches:
            wanted, times = flat_lists(batch.column(1)), flat_lists(batch.column(2))
            owner = np.repeat(np.arange(batch.num_rows), np.diff(batch.column(1).offsets.to_numpy()))
            at = np.minimum(np.searchsorted(pairs, wanted), max(0, len(pairs) - 1))
            found = pairs[at] == wanted if len(pairs) else np.zeros(len(wanted), bool)
            of, at, n = owner[found], at[found], times[found]
            count_sum = np.zeros(batch.num_rows, np.int64)
            np.add.at(count_sum, of, links[at] * n)
            n_best = np.bincount(of, best[at] * n, batch.num_rows).astype(np.int64)
            ends = pa.array(np.searchsorted(owner[~found], np.arange(batch.num_rows + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_best), pa.array(count_sum), *(pa.ListArray.from_arrays(ends, pa.array(x[~found], pa.int64())) for x in (wanted, times))],
                ["row", "n_best", "count_sum", "pairs", "pair_links"])

    known = texts.select("row", "pairs", "pair_links").mapInArrow(sums, "row long, n_best long, count_sum long, pairs array<long>, pair_links array<long>")
    rare = (known.select("row", F.explode(F.arrays_zip("pairs", "pair_links")).alias("held")).select("row", "held.pairs", "held.pair_links")
            .join(counts, F.col("pairs") == F.col("pair"))
            .select("row", (F.col("best").cast("long") * F.col("pair_links")).alias("n_best"), (F.col("links") * F.col("pair_links")).alias("count_sum")))
    totals = known.select("row", "n_best", "count_sum").unionByName(rare).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return texts.drop("pairs", "pair_links").join(totals, "row").drop("row")
