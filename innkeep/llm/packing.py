"""Packing documents into training sequences of several context sizes.

A document is encoded and closed with an end token. Full windows of the largest context are cut
off its front; the rest is routed to the smallest context that holds it. Each context is packed
from the largest down: a window starts with the longest waiting piece, its gap takes the longest
pieces that fit, from its own and all shorter contexts, and only a gap that no piece fits is closed
by cutting the shortest one. So every window is exactly full. What is left at the end of a
partition goes into ever smaller powers of two.

Windows of one context are counted off into step groups of equal token number, so that the steps
of a training run cost alike. A partition is packed as a stream, holding a bounded pool of pieces;
packing needs no shuffle.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.llm import bpe
from innkeep.llm.batches import id_and_text, slices

#: Tokens that wait in memory for a window, and pieces in one batch of results.
POOL_TOKENS = 2_000_000
BATCH_PIECES = 5_000
FIELDS = {"id": None, "start": "bigint", "length": "bigint", "doc_tokens": "bigint",
          "sequence_id": "bigint", "offset": "bigint", "context": "bigint", "step_group": "bigint",
          "ids": "binary"}


class Packer:
    """Packs the documents of one partition; ``rows`` holds finished pieces."""

    def __init__(self, partition: int, contexts: tuple[int, ...], step_tokens: int) -> None:
        self.base = partition << 36
        self.contexts = sorted(contexts, reverse=True)
        self.step_tokens = step_tokens
        self.rows: list[tuple] = []
        #: (length, arrival, id, start, tokens of the document, ids), shortest first.
        self.waiting: list[tuple] = []
        self.held = self.arrivals = self.sequences = 0
        self.of_context: Counter[int] = Counter()

    def window(self, pieces: list[tuple], size: int) -> None:
        """Finish one sequence of exactly the given size."""
        group = self.of_context[size] * size // self.step_tokens
        self.of_context[size] += 1
        offset = 0
        for length, _, doc, start, total, ids in pieces:
            self.rows.append((doc, start, length, total, self.base + self.sequences, offset, size,
                              self.base + (group << 13) + size.bit_length(), ids))
            offset += length
        self.sequences += 1

    def add(self, doc: object, ids: bytes) -> None:
        total, largest, start = len(ids) // 4, self.contexts[0], 0
        while total - start >= largest:
            self.window([(largest, 0, doc, start, total, ids[4 * start:4 * (start + largest)])],
                        largest)
            start += largest
        if start < total:
            self.wait((total - start, 0, doc, start, total, ids[4 * start:]))
        if self.held > POOL_TOKENS:
            self.pack()

    def wait(self, piece: tuple) -> None:
        self.arrivals += 1
        insort(self.waiting, (piece[0], self.arrivals, *piece[2:]))
        self.held += piece[0]

    def take(self, gap: int) -> tuple:
        """The longest piece that fits the gap, else the start of the shortest one."""
        i = bisect_right(self.waiting, (gap, self.arrivals + 1))
        piece = self.waiting.pop(max(0, i - 1))
        self.held -= piece[0]
        if piece[0] > gap:
            length, _, doc, start, total, ids = piece
            self.wait((length - gap, 0, doc, start + gap, total, ids[4 * gap:]))
            piece = (gap, 0, doc, start, total, ids[:4 * gap])
        return piece

    def fill(self, size: int) -> None:
        pieces, gap = [], size
        while gap:
            pieces.append(self.take(gap))
            gap -= pieces[-1][0]
        self.window(pieces, size)

    def pack(self, last: bool = False) -> None:
        """Fill windows, each context starting with pieces too long for the next smaller one."""
        for size, smaller in zip(self.contexts, [*self.contexts[1:], 0]):
            while self.held >= size and self.waiting[-1][0] > smaller:
                self.fill(size)
        while last and self.held:
            self.fill(min(self.contexts[0], 1 << self.held.bit_length() - 1))


def pack_documents(docs: DataFrame, path: str, end_token: int = 2,
                   contexts: tuple[int, ...] = (4096, 2048, 1024, 512),
                   step_tokens: int = 131_072, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Pack every document; a row for each piece.

    A piece has its document's id, ``start`` (tokens of the document before it), ``length``,
    ``doc_tokens`` (end token included), ``sequence_id``, its ``offset`` there, the sequence's
    ``context`` size, its ``step_group`` and the ``ids`` as little-endian 32-bit integers.
    Contexts are powers of two. A null or empty text is just its end token; repeated rows are
    packed each, a null id stays null, and other columns of the input are left out.
    """
    frame = id_and_text(docs, id_col, text_col)
    id_type = frame.schema["id"].dataType.simpleString()
    end = end_token.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = bpe.load(path)
        packer = Packer(TaskContext.get().partitionId(), contexts, step_tokens)
        types = None

        def ready() -> pa.RecordBatch:
            rows, packer.rows = packer.rows, []
            return pa.RecordBatch.from_arrays(
                [pa.array(values, t) for values, t in zip(zip(*rows), types)], list(FIELDS))

        for part in slices(batches):
            ids, texts = (part.column(part.schema.names.index(c)) for c in ("id", "text"))
            types = [ids.type, *[pa.int64()] * (len(FIELDS) - 2), pa.binary()]
            for doc, text in zip(ids.to_pylist(), texts.to_pylist()):
                packer.add(doc, vocabulary.encode(text) + end)
                if len(packer.rows) >= BATCH_PIECES:
                    yield ready()
        packer.pack(last=True)
        if packer.rows:
            yield ready()

    schema = ", ".join(f"{name} {kind or id_type}" for name, kind in FIELDS.items())
    return frame.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def packed_pieces(docs: DataFrame, path: str) -> DataFrame:
    """Where each piece of every document lies, with a checksum of its ids instead of them."""
    return pack_documents(docs, path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset", "context", "step_group")
