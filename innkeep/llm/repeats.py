"""Removing passages that occur more than once in a corpus, exactly.

A passage counts as repeated if it holds a window of a given number of words that also starts
anywhere else. Comparing all windows would move several times the corpus, so they are sought by
seeds: of the runs of a few words inside a window, the one with the least hash is its anchor. Equal
windows have the same anchor, and neighbouring windows mostly share one, so a document has one
anchor for a dozen words. Occurrences are joined on their anchors, each with the windows around it,
which extends a match to the left and right up to where the texts differ. Overlapping repeated
windows then form the maximal repeats.

A very common passage would bring all its occurrences to one task. Frequent anchors are therefore
found on a sample first; their windows are compared where the documents are read, and only one
occurrence of each is sent on, to a place of its own. The sample decides how rows travel, not what
is found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.llm.batches import slices
from innkeep.llm.components import prepare_checkpoints
from innkeep.llm.shingles import mixed, runs, word_hashes, words

ANCHOR_WORDS = 8
KEPT_BYTES = 6
#: Occurrences of one anchor that a task compares at once; what is left open between such parts
#: is settled by a join on the windows themselves.
PART_ROWS = 100_000
#: Share of documents in the sample, and how many of its anchors count as frequent at most.
SAMPLE, FREQUENT = 0.02, 2000


def anchors(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of a document, the first window of each, and a hash of every window."""
    seeds = runs(hashes, min(ANCHOR_WORDS, window))
    width = window - min(ANCHOR_WORDS, window) + 1
    at = np.lib.stride_tricks.sliding_window_view(seeds, width).argmin(axis=1)
    at += np.arange(len(at))
    first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    return seeds[at[first]], first, runs(hashes, window)


def binary(hashes: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Cut an array of window hashes into binary cells of so many; six bytes of each are kept.

    They only tell the windows of one anchor apart.
    """
    ends = np.r_[0, np.cumsum(counts * KEPT_BYTES)].astype(np.int32)
    kept = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 8 - KEPT_BYTES:]
    return pa.Array.from_buffers(pa.binary(), len(counts), [
        None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(kept))])


def window_hashes(cells: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes in binary cells, without the bytes left out, and their number in each cell."""
    ends = np.frombuffer(cells.buffers()[1], np.int32)[cells.offset:cells.offset + len(cells) + 1]
    kept = np.frombuffer(cells.buffers()[2], np.uint8)[ends[0]:ends[-1]].reshape(-1, KEPT_BYTES)
    hashes = np.zeros((len(kept), 8), np.uint8)
    hashes[:, 8 - KEPT_BYTES:] = kept
    return hashes.view("<u8").ravel(), np.diff(ends) // KEPT_BYTES


def spread(anchor: np.ndarray, key: np.ndarray, start: np.ndarray, counts: np.ndarray,
           seen: np.ndarray, frequent: np.ndarray, window: int) -> pa.RecordBatch:
    """Rows to send for some documents' anchors.

    Rows of frequent anchors are cut into windows. One occurrence of each goes on under its own
    hash; those that repeat here already are also listed as settled, without ``windows``.
    """
    row = np.repeat(np.arange(len(anchor)), counts)
    often = np.isin(anchor, frequent)
    cut = np.flatnonzero(often[row])
    place = start[row[cut]] + cut - (np.cumsum(counts) - counts)[row[cut]]
    full = mixed(anchor[row[cut]].view(np.uint64) + seen[cut])
    _, first, which, times = np.unique(full, return_index=True, return_inverse=True,
                                       return_counts=True)
    again = np.flatnonzero(times[which] > 1)
    apart = mixed(key[row[cut[again]]].view(np.uint64) + place[again].astype(np.uint64))
    sizes = np.r_[counts[~often], np.ones(len(first), int), np.zeros(len(again), int)]
    windows = binary(np.r_[seen[~often[row]], seen[cut[first]]], sizes)
    none = pa.array(np.arange(len(sizes)) >= len(sizes) - len(again))
    begin = np.r_[start[~often], place[first], place[again]].astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.r_[anchor[~often], full[first].view(np.int64), apart.view(np.int64)]),
         pa.array(np.r_[key[~often], key[row[cut[first]]], key[row[cut[again]]]]),
         pa.array(begin), pc.if_else(none, pa.scalar(None, pa.binary()), windows)],
        ["anchor", "key", "start", "windows"])


def settle(batch: pa.RecordBatch, window: int, parted: set[int]) -> list[np.ndarray]:
    """Spans of repeated windows among the occurrences given, sorted by anchor.

    Returns columns key, start, stop, seen: ``seen`` is 0 for a span of words. For an anchor whose
    occurrences come in parts, one occurrence of each window is listed too, with its hash there.
    """
    anchor, key, start = (batch.column(i).to_numpy() for i in range(3))
    seen, counts = window_hashes(batch.column(3))
    row = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts) + start[row]
    full = mixed(anchor.view(np.uint64)[row] + seen)
    order = np.argsort(full)
    same = full[order][1:] == full[order][:-1]
    repeated = np.zeros(len(row), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True

    hits = np.flatnonzero(repeated)
    begins = np.ones(len(hits), bool)
    begins[1:] = (np.diff(hits) != 1) | (row[hits[1:]] != row[hits[:-1]])
    at = np.flatnonzero(begins)
    last = hits[np.r_[at[1:], len(hits)] - 1] if len(at) else at
    out = [[key[row[hits[at]]], place[hits[at]], place[last] + window, np.zeros(len(at), np.int64)]]
    if parted:
        one = order[np.r_[True, ~same]] if len(order) else order
        one = one[np.isin(anchor[row[one]], list(parted))]
        out.append([key[row[one]], place[one], place[one] + window, full[one].view(np.int64)])
    return [np.concatenate(c) for c in zip(*out)]


def repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    """Spans of words covered by repeated windows, as ``key`` and an array ``spans``.

    Takes ``key``, which equal texts share, and ``text``, a row for each document.
    """
    def seek(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = []
            for key, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                hashes = word_hashes(words(text))
                if len(hashes) >= window:
                    seeds, first, seen = anchors(hashes, window)
                    found.append((seeds.view(np.int64), np.full(len(first), key), first,
                                  np.diff(np.r_[first, len(seen)]), seen))
            if found:
                yield spread(*map(np.concatenate, zip(*found)), frequent, window)

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        parted: set[int] = set()

        def ready(rows: pa.RecordBatch) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(settle(rows, window, parted), (
                    pa.int64(), pa.int32(), pa.int32(), pa.int64()))],
                ["key", "start", "stop", "seen"])

        for batch in batches:
            known = pc.is_null(batch.column(3))
            if len(done := batch.filter(known)):
                start = done.column(2)
                yield pa.RecordBatch.from_arrays(
                    [done.column(1), start, pc.add(start, pa.scalar(window, pa.int32())),
                     pa.array(np.zeros(len(done), np.int64))], ["key", "start", "stop", "seen"])
            batch = batch.filter(pc.invert(known))
            if not len(batch):
                continue
            seeds = batch.column(0).to_numpy()
            cut = int(np.searchsorted(seeds, seeds[-1]))
            if cut:  # all occurrences of the anchors before the last one are here
                yield ready(pa.concat_batches([*held, batch.slice(0, cut)]))
                held, parted = [], set()
            held.append(batch.slice(cut))
            if sum(map(len, held)) >= PART_ROWS:
                parted = parted | {int(seeds[-1])}
                yield ready(pa.concat_batches(held))
                held = []
        if held:
            yield ready(pa.concat_batches(held))

    columns = "anchor bigint, key bigint, start int, windows binary"
    frequent = np.zeros(0, np.int64)
    sample = texts.select("key", "text").sample(SAMPLE, 1).mapInArrow(seek, columns)
    counted = sample.groupBy("anchor").count().where("count > 9").orderBy(F.desc("count"))
    frequent = np.array([r[0] for r in counted.limit(FREQUENT).collect()], np.int64)
    seeds = texts.select("key", "text").mapInArrow(seek, columns)
    found = seeds.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        extend, "key bigint, start int, stop int, seen bigint").checkpoint()
    open_ones = found.where("seen != 0")
    again = open_ones.groupBy("seen").count().where("count > 1").select("seen")
    settled = found.where("seen = 0").union(open_ones.join(again, "seen").select(found.columns))
    return settled.groupBy("key").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))


def remove_repeats(docs: DataFrame, window: int = 35, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Remove every word covered by a repeated window: the columns of the input and three more.

    ``n_words`` and ``n_removed`` count words, ``kept`` holds the words left, joined by spaces.
    Windows are judged on the input, so all occurrences of a passage go. A null or empty text has
    no words, and a text shorter than a window keeps all of its own. Repeated rows are copies of
    each other. Input columns named like the three new ones are replaced.
    """
    prepare_checkpoints(docs)
    own = ("n_words", "n_removed", "kept")
    kept = [c for c in docs.columns if c.lower() not in own]
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.select(F.struct(*kept).alias("row"), text.alias("text"),
                        F.xxhash64(text).alias("key"))
    spans = repeated_spans(keyed, window)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            made = []
            for text, spans in zip(part.column("text").to_pylist(),
                                   part.column("spans").to_pylist()):
                found = words(text)
                left = np.ones(len(found), bool)
                for span in spans or ():
                    left[span["start"]:span["stop"]] = False
                rest = [found[i] for i in np.flatnonzero(left)] if spans else found
                made.append((len(found), len(found) - len(rest), b" ".join(rest).decode()))
            yield pa.RecordBatch.from_arrays(
                [part.column("row"), *(pa.array(c, t) for c, t in zip(
                    zip(*made), (pa.int64(), pa.int64(), pa.string())))], ["row", *own])

    joined = keyed.join(spans, "key", "left").select("row", "text", "spans")
    row = joined.schema["row"].dataType.simpleString()
    return joined.mapInArrow(cut, f"row {row}, n_words bigint, n_removed bigint, kept string"
                             ).select("row.*", *own)


def repeat_report(docs: DataFrame) -> DataFrame:
    """Per document the number of words, how many repeats cover, and a digest of the rest."""
    return remove_repeats(docs.select("doc_id", "text")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
