"""Threshold-scaled fingerprints of documents.

A fingerprint keeps every hash of a run of five words that lies below a fixed fraction of the hash
range, so its size follows the text's. Fingerprints of parts merge by union into that of the whole,
and since the same hashes are kept everywhere, both the likeness of two texts and the containment
of a short one in a long one can be estimated from fingerprints alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.llm.batches import id_and_text, map_texts, slices
from innkeep.llm.shingles import shingle_set

#: One of so many hashes is kept.
SCALE = 4


def fingerprint(text: str) -> np.ndarray:
    """Kept hashes of a text, ascending; a text with words keeps at least its smallest."""
    found = shingle_set(text)
    count = np.searchsorted(found, np.uint64(2**64 // SCALE))
    return np.unique((found[:max(count, 1)] >> np.uint64(32)).astype(np.uint32))


def written(hashes: np.ndarray) -> str:
    """A fingerprint as text, eight hexadecimal digits a hash."""
    return hashes.astype(">u4").tobytes().hex()


def read(text: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(text), ">u4").astype(np.uint32)


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Fingerprint of two texts taken together."""
    both = np.union1d(a, b)
    return both[:max(np.searchsorted(both, np.uint32(2**32 // SCALE)), 1)]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated Jaccard similarity; two texts without words are alike."""
    shared = len(np.intersect1d(a, b, assume_unique=True))
    union = len(a) + len(b) - shared
    return shared / union if union else 1.0


def containment(a: np.ndarray, b: np.ndarray) -> float | None:
    """Estimated share of the first text's runs of words that the second one has too.

    Only hashes below the fixed fraction count, since a longer text keeps no others. A short text
    may have none, which gives no estimate. A text without words is contained in every text.
    """
    below = a[:np.searchsorted(a, np.uint32(2**32 // SCALE))]
    if not len(below):
        return None if len(a) else 1.0
    return len(np.intersect1d(below, b, assume_unique=True)) / len(below)


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """Fingerprint every text: id and ``fingerprint``.

    A null or empty text has an empty one. Repeated rows each give a row, a null id stays null,
    and other columns of the input are left out.
    """
    made = map_texts(id_and_text(docs, id_col, text_col), lambda texts: {
        "fingerprint": pa.array([written(fingerprint(t)) for t in texts], pa.string())},
        "fingerprint string")
    return made.withColumnRenamed("id", id_col)


def in_order(frame: DataFrame) -> DataFrame:
    """Deal rows by ranges of ``id`` so that each finds its successor in its own partition.

    Adds ``range`` and ``tail``: in every range the rows ascend, and a last one with tail 1 is a
    copy of the row that follows the range; the first row of all follows the last.
    """
    ranges = 4 * int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = frame.agg(F.percentile_approx(
        "id", F.lit([i / ranges for i in range(1, ranges)]), F.lit(100 * ranges))).first()[0]
    bounds = sorted(set(bounds or []))
    known = F.lit(bounds) if bounds else F.array().cast("array<bigint>")
    placed = frame.withColumn("range", F.coalesce(
        F.size(F.filter(known, lambda b: b < F.col("id"))), F.lit(0)))
    # One row for each range.
    firsts = sorted(placed.select("range", "id").groupBy("range").agg(
        F.min(F.struct(F.col("id").isNotNull().alias("known"), "id")).alias("first")).collect())
    before = {(r["range"], r["first"]["id"]): firsts[i - 1]["range"] for i, r in enumerate(firsts)}
    copies = F.array().cast("array<struct<range:int,tail:int>>")
    own = F.struct("range", F.lit(0).alias("tail"))
    if before:
        previous = F.create_map(*(x for (here, _), there in before.items()
                                  for x in (F.lit(here), F.lit(there))))
        first = F.create_map(*(x for here, i in before
                               for x in (F.lit(here), F.lit(i).cast("bigint"))))
        copies = F.when(F.col("id").eqNullSafe(F.element_at(first, F.col("range"))), F.array(
            own, F.struct(F.element_at(previous, F.col("range")).alias("range"),
                          F.lit(1).alias("tail")))).otherwise(F.array(own))
    dealt = placed.withColumn("at", F.explode(copies)).select(
        *frame.columns, F.col("at.range").alias("range"), F.col("at.tail").alias("tail"))
    return dealt.repartition("range").sortWithinPartitions("range", "tail", "id", "text")


def edit_report(docs: DataFrame) -> DataFrame:
    """How far fingerprints follow an edit: the second half of each document is replaced.

    The new half is the beginning of the next document by id. Returns both fingerprints, the
    edited text's digest, the likeness of the document to its edited text and to the next one.
    Null ids come first; rows under one id are ordered by their text.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for part in slices(batches):
            out = []
            for doc, text, at, tail in zip(*(c.to_pylist() for c in part.columns)):
                now = doc, text, at, fingerprint(text)
                if last and last[2] == at:
                    doc, old, _, own = last
                    half = len(old) // 2
                    edited = old[:len(old) - half] + text[:half]
                    changed = fingerprint(edited)
                    out.append((doc, len(old), hashlib.sha256(edited.encode()).hexdigest(),
                                written(own), written(changed), likeness(own, changed),
                                likeness(own, now[3])))
                last = None if tail else now
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                    zip(*out), [pa.int64()] * 2 + [pa.string()] * 3 + [pa.float64()] * 2)], names)

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
             "near_edited", "near_next"]
    kinds = ["bigint"] * 2 + ["string"] * 3 + ["double"] * 2
    frame = id_and_text(docs, "doc_id", "text").withColumn("id", F.col("id").cast("bigint"))
    return in_order(frame).select("id", "text", "range", "tail").mapInArrow(
        compare, ", ".join(map(" ".join, zip(names, kinds))))
