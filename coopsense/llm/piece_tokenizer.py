"""Encoding and decoding with the pieces of a SentencePiece model.

An Aho-Corasick automaton over all pieces finds, in one pass over the text, every
piece that ends at each position; a Viterbi step relaxes the best score there.
Characters that no piece covers become byte pieces, so decoding gives back the
exact text. The best sum need not be the segmentation that a BPE model's own
merges give. No piece holds a blank after another character, so texts are cut
before blanks and each distinct part is encoded once per worker.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coopsense.session import ship_package

BLANK = "▁"
PART = re.compile(r" +[^ ]*")
#: Below the score of any text.
UNREACHED = float("-inf")
#: Further places that no piece may cross: between a letter and a mark, and after a line break.
INNER = re.compile("(?<=[a-zA-Z\u00c0-\u024f])(?=[,.!?;:|\n])|(?<=\n)")
#: Most distinct parts a worker remembers (some 150 bytes each), and the longest one; the memory starts anew beyond that.
REMEMBERED, LONGEST = 400_000, 48


def log_chances(scores: list[float]) -> list[float]:
    """Scores that add up over a text.

    Unigram models hold log-probabilities already. BPE models hold merge ranks
    (0, -1, -2, ...), which say nothing in sums: two early merges beat one late
    one of the whole word. Pieces are merged in order of frequency, so by
    Zipf's law the piece of rank r has a chance in proportion to 1 / (r + 1).
    """
    if any(s > 0 or s != int(s) for s in scores):
        return scores
    total = math.log(sum(1 / (r + 1) for r in range(len(scores))))
    return [-math.log(1 - s) - total for s in scores]


class PieceTokenizer:
    """Pieces and scores of one model file; built anew in each worker from the file's bytes."""

    def __init__(self, model: bytes):
        self.model = model
        self.memory: dict[str, bytes] = {}

    def __reduce__(self):
        return PieceTokenizer, (self.model,)

    @cached_property
    def pieces(self) -> list[str | int]:
        """By id: the text that the piece stands for, the byte of a byte piece, or nothing for a control piece."""
        import sentencepiece

        p = sentencepiece.SentencePieceProcessor(model_proto=self.model)
        self.scores = log_chances([p.get_score(i) for i in range(p.get_piece_size())])
        return ["" if p.is_control(i) or p.is_unknown(i) or p.is_unused(i) else int(p.id_to_piece(i)[3:5], 16) if p.is_byte(i)
                else p.id_to_piece(i).replace(BLANK, " ") for i in range(p.get_piece_size())]

    @cached_property
    def automaton(self):
        import ahocorasick

        machine = ahocorasick.Automaton()
        for i, piece in enumerate(self.pieces):
            if isinstance(piece, str) and piece:
                machine.add_word(piece, (len(piece), self.scores[i], i))
        machine.make_automaton()
        self.bytes_at = {piece: i for i, piece in enumerate(self.pieces) if isinstance(piece, int)}
        self.unknown_score = min(self.scores) - 10
        self.single = {piece for piece in self.pieces if isinstance(piece, str) and len(piece) == 1}
        texts = [piece for piece in self.pieces if isinstance(piece, str)]
        self.inner = not any(0 < cut.start() < len(piece) for piece in texts for cut in INNER.finditer(piece))
        if any(re.search("[^ ] ", piece) for piece in texts) or len(self.bytes_at) < 256:
            raise ValueError("the model has pieces across blanks, or no pieces for all bytes")
        return machine

    def best(self, part: str) -> list[int]:
        """The ids of the segmentation with the highest total score; ties go to the longer last piece."""
        find = self.automaton.iter
        score, last = [0.0] + [UNREACHED] * len(part), [(1, None)] * (len(part) + 1)
        known, reached = self.single.issuperset(part), 0
        for end, (length, value, i) in find(part):
            if not known:  # characters without a piece of their own may leave places that only byte pieces reach
                for at in range(reached, end):
                    score[at + 1] = max(score[at + 1], score[at] + self.unknown_score)
                reached = end
            total = score[end + 1 - length] + value
            if total > score[end + 1]:
                score[end + 1], last[end + 1] = total, (length, i)
        ids, end = [], len(part)
        while end:
            length, i = last[end]
            if i is None:
                ids += [self.bytes_at[b] for b in reversed(part[end - 1].encode(errors="surrogatepass"))]
            else:
                ids.append(i)
            end -= length
        return ids[::-1]

    def part_ids(self, part: str) -> bytes:
        """Ids of one part as packed 32-bit integers, remembered."""
        ids = self.memory.get(part)
        if ids is None:
            smaller = [p for p in INNER.split(part) if p] if self.automaton and self.inner else [part]
            ids = b"".join(map(self.part_ids, smaller)) if len(smaller) > 1 else array("i", self.best(part)).tobytes()
            if len(part) <= LONGEST:
                if len(self.memory) >= REMEMBERED:
                    self.memory.clear()
                self.memory[part] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text. A blank is put before it, as these models expect; an empty text has no ids."""
        return np.frombuffer(b"".join(map(self.part_ids, PART.findall(" " + text))) if text else b"", np.int32)

    def decode(self, ids: list[int]) -> str:
        """The text of ids, without the blank that encoding put first."""
        pieces = self.pieces
        found = [pieces[i] for i in ids]
        try:
            return "".join(found)[1:]
        except TypeError:
            return b"".join(bytes([p]) if isinstance(p, int) else p.encode() for p in found).decode(errors="replace")[1:]


def load(path: str) -> PieceTokenizer:
    """The tokenizer of a ``.model`` file that the driver can read; its bytes travel with the job."""
    with open(path, "rb") as file:
        return PieceTokenizer(file.read())


def encode(docs: DataFrame, tokenizer: PieceTokenizer) -> DataFrame:
    """``doc_id, piece_ids, n_pieces, round_trip`` of every row.

    ``round_trip`` says whether decoding the ids gives back the text. A null text
    has null ids and a null ``round_trip``.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        t = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = part.column(1).to_pylist()
                ids = [None if x is None else t.encode(x) for x in texts]
                ends = pa.array(np.cumsum([0, *(0 if x is None else len(x) for x in ids)]), pa.int32())
                values = pa.array(np.concatenate([np.zeros(0, np.int32), *(x for x in ids if x is not None)]))
                missing = pa.array([x is None for x in texts])
                same = pa.array([None if x is None else t.decode(i.tolist()) == x for x, i in zip(texts, ids, strict=True)], pa.bool_())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(ends, values, mask=missing), same], ["doc_id", "piece_ids", "round_trip"])

    found = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(tokens, "doc_id long, piece_ids array<int>, round_trip boolean")
    return found.select("doc_id", "piece_ids", F.when(F.col("piece_ids").isNotNull(), F.size("piece_ids")).alias("n_pieces"), "round_trip")


def decode(encoded: DataFrame, tokenizer: PieceTokenizer) -> DataFrame:
    """``doc_id, text`` from ``encoded(doc_id, piece_ids)``; null ids give a null text."""
    ship_package(encoded.sparkSession)
    shared = encoded.sparkSession.sparkContext.broadcast(tokenizer)

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [None if ids is None else shared.value.decode(ids) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "piece_ids").mapInArrow(texts, "doc_id long, text string")
