"""Short codes for vectors: each part of a vector becomes the number of its codebook's nearest entry.

Codebooks are fitted by k-means in whole numbers, so that every run gives the same codes. The
search for the nearest entry uses the parts' last assignment. The parts of one entry lie in a
*ball* around it. Another entry can only be as near to a part as its own if the two entries are at
most twice as far apart as the part is from its own. So the ball's radius tells which entries are
its neighbours; parts in the ball's *stable core* have none and are skipped; and the others lie in
*rings*, each of which needs only the neighbours up to a certain distance. The result equals a
search through all entries.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.llm.components import prepare_checkpoints

SCALE, PARTS, ENTRIES, ROUNDS = 1024, 4, 256, 4
#: Components beyond this size would not leave room for exact sums of squares.
LARGEST = 2**15
#: Distances that are worked out at once.
BLOCK = 2_000_000


def nearest_entries(x: np.ndarray, last: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of every row and its squared distance; the lower number wins a tie.

    ``last`` is any entry for each row; the nearer it is, the fewer others are looked at.
    """
    apart = ((book[:, None] - book)**2).sum(2)
    near = np.argsort(apart, axis=1, kind="stable")
    apart = np.take_along_axis(apart, near, 1)
    best, least = last.astype(np.int64), ((x - book[last])**2).sum(1)
    order = np.argsort(last, kind="stable")
    for ball in np.split(order, np.flatnonzero(np.diff(last[order])) + 1):
        if not len(ball):
            continue
        own = int(last[ball[0]])
        reach = np.searchsorted(apart[own], 4 * least[ball], "right")  # neighbours of each row
        inner = 1
        while inner < reach.max():  # rings of twice as many neighbours each; the core has one
            outer = 2 * inner
            ring = ball[(reach > inner) & (reach <= outer)]
            others = np.sort(near[own, :outer])
            for start in range(0, len(ring), size := max(1, BLOCK // (len(others) * x.shape[1]))):
                rows = ring[start:start + size]
                away = ((x[rows, None] - book[others])**2).sum(2)
                first = away.argmin(1)  # of equally near ones the lowest
                best[rows], least[rows] = others[first], away[np.arange(len(rows)), first]
            inner = outer
    return best, least


def matrix(column: pa.Array) -> np.ndarray:
    """Rows of a list column whose lists have one length."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.int64)


def assign(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """Assign every part anew: the column ``codes``, and ``error``, the sum of squared distances."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            names = batch.schema.names
            x, last = (matrix(batch.column(names.index(c))) for c in ("x", "codes"))
            found = [nearest_entries(part, codes, book) for part, codes, book in zip(
                np.split(x, PARTS, 1), last.T, books)]
            codes = np.stack([best for best, _ in found], 1).astype(np.int32)
            made = {"codes": pa.ListArray.from_arrays(
                        np.arange(len(batch) + 1, dtype=np.int32) * PARTS, codes.ravel()),
                    "error": pa.array(sum(least for _, least in found))}
            yield pa.RecordBatch.from_arrays(
                [made[c] if c in made else batch.column(c) for c in names], names)

    return vectors.mapInArrow(run, vectors.schema)


def entry_sums(vectors: DataFrame, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and sum of the parts assigned to each entry; the driver holds one row for each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
        for batch in filter(len, batches):
            x, codes = matrix(batch.column("x")), matrix(batch.column("codes"))
            for i, part in enumerate(np.split(x, PARTS, 1)):
                np.add.at(count[i], codes[:, i], 1)
                np.add.at(total[i], codes[:, i], part)
        part, entry = np.nonzero(count)
        sums = total[part, entry]
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), pa.array(count[part, entry]),
             pa.array(list(sums), pa.list_(pa.int64()))], ["part", "entry", "n", "sums"])

    made = vectors.select("x", "codes").mapInArrow(
        run, "part bigint, entry bigint, n bigint, sums array<bigint>")
    width = books.shape[2]
    rows = made.groupBy("part", "entry").agg(
        F.sum("n"), F.array(*(F.sum(F.col("sums")[i]) for i in range(width)))).collect()
    count, total = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
    for part, entry, n, sums in rows:
        count[part, entry], total[part, entry] = n, sums
    return count, total


def whole_numbers(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Usable vectors with components in whole steps, as ``x``, and their id."""
    usable = F.forall(vector_col, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    # NaN is greater than infinity in Spark's order.
    steps = F.transform(vector_col, lambda v: F.floor(v.cast("double") * SCALE).cast("int"))
    fits = F.forall(vector_col, lambda v: F.abs(v) < LARGEST)
    too_large = F.raise_error(F.lit(f"vector component of {LARGEST} or more")).cast("array<int>")
    checked = F.when((F.size(vector_col) > 0) & usable, F.when(fits, steps).otherwise(too_large))
    return vectors.select(F.struct(*vectors.columns).alias("row"), F.col(id_col).alias("id"),
                          checked.alias("x")).where("x IS NOT NULL")


def encode_vectors(vectors: DataFrame, entries: int = ENTRIES, rounds: int = ROUNDS,
                   id_col: str = "vec_id", vector_col: str = "embedding"
                   ) -> tuple[DataFrame, np.ndarray]:
    """Fit codebooks to all vectors and encode them: the input's columns, ``codes`` and ``error``.

    ``codes`` holds the number of each part's entry, ``error`` the sum of its parts' squared
    distances, in steps of 1/1024. The second result is the codebooks, by part and entry. They
    start from the vectors with the least ids.

    Vectors that are null or empty or hold nulls, NaN or infinities are left out. So are those whose length
    differs from the first one's, since they cannot be compared with it. The length must be a
    multiple of four and components smaller than 2**15, or the job fails. Repeated rows are encoded
    each; an empty table gives no rows and empty codebooks. Input columns named like the two new
    ones are replaced.
    """
    prepare_checkpoints(vectors)
    kept = whole_numbers(vectors, id_col, vector_col)
    first = kept.orderBy("id", "x").select("x").limit(entries).collect()
    length = len(first[0].x) if first else 0
    if length % PARTS:
        raise ValueError(f"vectors of {length} components cannot be cut into {PARTS} equal parts")
    if first and any(len(r.x) != length for r in first):
        first = kept.where(F.size("x") == length).orderBy("id", "x").select("x").limit(
            entries).collect()
    books = np.array([r.x for r in first], np.int64).reshape(
        len(first), PARTS, length // PARTS).swapaxes(0, 1)
    state = kept.where(F.size("x") == length).withColumns(
        {"codes": F.array_repeat(F.lit(0), PARTS), "error": F.lit(0).cast("bigint")})
    for _ in range(rounds if length else 0):
        state = assign(state, books).checkpoint()
        count, total = entry_sums(state, books)
        books = np.where(count[:, :, None] > 0, total // np.maximum(count, 1)[:, :, None], books)
    if length:
        state = assign(state, books)
    columns = [c for c in vectors.columns if c.lower() not in ("codes", "error")]
    return state.select(*(F.col("row")[c].alias(c) for c in columns), "codes", "error"), books


def vector_codes(vectors: DataFrame) -> DataFrame:
    """Code and error of every vector, the error of all with its label, and a codebook digest."""
    encoded, books = encode_vectors(vectors.select("vec_id", "embedding", "label"))
    encoded = encoded.drop("embedding").checkpoint()
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    by_label = encoded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return encoded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
