"""Approximate nearest neighbours by cross-polytope hashing.

A hash turns all vectors by a pseudo-rotation, three rounds of random signs and a fast Hadamard
transform, and assigns each to the signed axis nearest to it. Vectors that agree in their axes share
a cell; large tables combine two hashes, so that their cells multiply. How near a query's neighbours
are is estimated from a sample. From that follows how likely they lie at each axis, and the query
looks into its likeliest cells until these hold most of the probability: a few where neighbours are
near, many where the vectors have no structure. The vectors there are scored exactly, each once.

Cells are put together into blocks of bounded size, or split over several. A query that would reach
too few vectors looks into all cells.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innkeep.llm.components import prepare_checkpoints

#: Probability that a neighbour lies in the cells that a query looks into.
MASS = 0.85
#: Vectors from which the nearness of neighbours is estimated; all vectors are searched.
SAMPLE = 4000
#: Vectors that a cell must hold on average before a second hash splits it.
CELL = 32
#: Vectors in one block.
PART = 4000
#: Pairs of a query and a cell that are looked at together.
LOOKS = 4_000_000


def rotated(vectors: np.ndarray, table: int) -> np.ndarray:
    """Vectors after the pseudo-rotation of a table, padded to a power of two."""
    size = 1 << max(vectors.shape[1] - 1, 0).bit_length()
    x = np.zeros((len(vectors), size))
    x[:, :vectors.shape[1]] = vectors
    signs = np.random.default_rng([size, table]).choice([-1.0, 1.0], (3, size))
    for sign in signs:
        x *= sign
        half = 1
        while half < size:
            pairs = x.reshape(len(x), -1, 2, half)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]],
                         axis=2).reshape(len(x), size)
            half *= 2
    return x


@dataclass
class Cells:
    """Cells of vectors, and which of them a query looks into."""

    #: Ids and vectors of the sample, and which of its vectors is as near as the last neighbour.
    ids: np.ndarray
    sample: np.ndarray
    rank: int
    hashes: int

    def turned(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """How far each vector points along every signed axis of a hash, from -1 to 1."""
        x = rotated(unit(vectors), table)
        x /= x.shape[1] ** 1.5
        return np.c_[x, -x]

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """Number of each vector's cell."""
        cell = np.zeros(len(vectors), np.int64)
        for table in range(self.hashes):
            x = self.turned(vectors, table)
            cell = cell * x.shape[1] + x.argmax(axis=1)
        return cell

    def nearness(self, ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Estimated cosine between each query and the last of its neighbours."""
        scores = vectors @ self.sample.T
        scores[ids[:, None] == self.ids] = -np.inf
        at = max(0, scores.shape[1] - self.rank)
        last = np.argpartition(scores, at, axis=1)[:, at]
        return np.clip((unit(vectors) * unit(self.sample[last])).sum(axis=1), 0.01, 0.9999)

    def likely(self, ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """For each query, hash and axis whether neighbours are likely to lie there.

        A neighbour of cosine c points along an axis c times as far as the query, give or take a
        normal error, and lies at the axis along which it points farthest. The level that one axis
        is expected to pass is found by bisection; chances are those of passing it.
        """
        cosine, out = self.nearness(ids, vectors)[:, None], []
        for table in range(self.hashes):
            x = self.turned(vectors, table)
            error = np.sqrt((1 - cosine ** 2) * 2 / x.shape[1])
            low, high = np.full_like(cosine, -1), np.full_like(cosine, 2)
            for _ in range(20):
                level = (low + high) / 2
                # The logistic curve is close to the normal distribution's.
                chance = 1 / (1 + np.exp(np.clip(1.702 * (level - cosine * x) / error, -50, 50)))
                many = chance.sum(axis=1, keepdims=True) > 1
                low, high = np.where(many, level, low), np.where(many, high, level)
            order = np.argsort(-x, axis=1, kind="stable")
            ranked = np.take_along_axis(chance, order, 1)
            before = np.cumsum(ranked, axis=1) - ranked
            chosen = np.zeros(x.shape, bool)
            np.put_along_axis(chosen, order, before < MASS ** (1 / self.hashes) * ranked.sum(
                axis=1, keepdims=True), 1)
            out.append(chosen)
        return np.stack(out, axis=1)


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1 in the same directions."""
    x = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return x / np.sqrt((x ** 2).sum(axis=1, keepdims=True))


def within(likely: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """For each query and each of the given cells whether the query looks into it."""
    out = np.ones((len(likely), len(cells)), bool)
    for table in reversed(range(likely.shape[1])):
        cells, axis = np.divmod(cells, likely.shape[2])
        out &= likely[:, table, axis]
    return out


def best(query: np.ndarray, ids: np.ndarray, vectors: np.ndarray, scores: np.ndarray,
         own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k largest inner products with one query, ties to the smaller id."""
    near = np.flatnonzero((ids != own) & (scores > -np.inf))
    if len(near) > k:
        limit = np.partition(scores[near], len(near) - k)[len(near) - k]
        near = near[scores[near] >= limit - 1e-9 * (1 + abs(limit))]
    exact = (vectors[near] * query).sum(axis=1)
    order = np.lexsort((ids[near], -exact))[:k]
    return ids[near][order], exact[order]


def usable(column: Column) -> Column:
    """Whether a vector is neither null nor zero and has only finite numbers."""
    return F.coalesce(F.forall(column, lambda x: F.coalesce(
        F.abs(x) < float("inf"), F.lit(False))) & F.exists(column, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """Nearest vectors by inner product: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    ``is_query`` picks the queries; all vectors but a query's own are candidates. Unusable vectors,
    those without an id and those whose length is not the most common one take no part. Of rows
    that repeat an id the one with the least vector counts; ties go to the smaller id. Other columns
    are left out.
    """
    prepare_checkpoints(vectors)
    known = vectors.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias(
            "vector"), F.coalesce(is_query, F.lit(False)).alias("query"))
    length = known.agg(F.mode(F.size("vector"))).first()[0] or 1
    known = known.where(F.size("vector") == length).groupBy("id").agg(
        F.min("vector").alias("vector"), F.max("query").alias("query")).checkpoint()

    total = known.count()
    sample = known.select("id", "vector").orderBy(F.xxhash64("id"), "id").limit(SAMPLE).collect()
    axes = 2 << (length - 1).bit_length()
    cells = Cells(np.array([r.id for r in sample], np.int64),
                  np.array([r.vector for r in sample]).reshape(-1, length),
                  max(1, round(k * len(sample) / max(total, 1))), 1 + (total >= CELL * axes ** 2))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = batch.column(0).flatten().to_numpy().reshape(len(batch), -1)
                yield pa.RecordBatch.from_arrays([pa.array(cells.of(x))], ["cell"])

    # There are at most as many cells as pairs of axes, however large the table.
    counts = known.select("vector").mapInArrow(count, "cell bigint").groupBy("cell").count().collect()
    numbers, sizes = np.array(sorted(counts), np.int64).reshape(-1, 2).T
    ends = np.cumsum(sizes)
    first, last = (ends - sizes) // PART, (ends - 1) // PART
    blocks = np.arange(last[-1] + 1 if len(last) else 0)
    # Blocks hold consecutive cells.
    low, high = np.searchsorted(last, blocks), np.searchsorted(first, blocks, "right")

    def rows(block, asks, ids, x, cell, likely) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(block), pa.array(np.full(len(ids), asks)), pa.array(ids),
             pa.array(list(x), pa.list_(pa.float64())), pa.array(cell),
             pa.array(likely, pa.binary())],
            ["block", "query", "id", "vector", "cell", "likely"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                ids = part.column(0).to_numpy()
                x = part.column(1).flatten().to_numpy().reshape(len(part), -1)
                cell = cells.of(x)
                at = np.searchsorted(numbers, cell)
                block = first[at] + ids % (last[at] - first[at] + 1)
                yield rows(block, False, ids, x, cell, [None] * len(ids))
                asks = part.column(2).to_numpy(zero_copy_only=False)
                if not asks.any():
                    continue
                ids, x = ids[asks], x[asks]
                step = max(1, LOOKS // len(numbers))
                for begin in range(0, len(ids), step):
                    yield from questions(ids[begin:begin + step], x[begin:begin + step])

    def questions(ids: np.ndarray, x: np.ndarray) -> Iterator[pa.RecordBatch]:
        likely = cells.likely(ids, x)
        # The query itself may be among those reached.
        likely[within(likely, numbers) @ sizes <= k] = True
        reached = np.cumsum(np.c_[np.zeros(len(ids), int), within(likely, numbers)], axis=1)
        asked, block = np.nonzero(reached[:, high] > reached[:, low])
        packed = [bits.tobytes() for bits in np.packbits(likely.reshape(len(ids), -1), axis=1)]
        for start in range(0, len(asked), 5000):
            some = asked[start:start + 5000]
            yield rows(block[start:start + 5000], True, ids[some], x[some],
                       np.zeros(len(some), np.int64), [packed[i] for i in some])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        block = points = None
        for rows in runs(batches, 2):
            x = rows.column(3).flatten().to_numpy().reshape(len(rows), -1)
            ids = rows.column(2).to_numpy()
            if rows.column(0)[0].as_py() != block:
                block, held, points = rows.column(0)[0].as_py(), [], None
            if not rows.column(1)[0].as_py():
                held.append((rows.column(4).to_numpy(), ids, x))
                continue
            if points is None:
                cell, names, points = (np.concatenate(c) for c in zip(*held))
                order = np.argsort(cell, kind="stable")
                names, points = names[order], points[order]
                inside, starts = np.unique(cell[order], return_index=True)
                held = []
            for start in range(0, len(rows), 500):
                asked, owners = x[start:start + 500], ids[start:start + 500]
                bits = np.frombuffer(b"".join(rows.column(5)[start:start + 500].to_pylist()), np.uint8)
                likely = np.unpackbits(bits.reshape(len(asked), -1), axis=1)[:, :cells.hashes * axes]
                looks = within(likely.reshape(len(asked), cells.hashes, axes).astype(bool), inside)
                scores = np.full((len(asked), len(points)), -np.inf)
                for i, (a, b) in enumerate(zip(starts, [*starts[1:], len(points)])):
                    some = np.flatnonzero(looks[:, i])
                    scores[some, a:b] = asked[some] @ points[a:b].T
                found = [best(q, names, points, s, own, k) for q, s, own in zip(asked, scores, owners)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(owners), pa.array([f[0] for f in found], pa.list_(pa.int64())),
                     pa.array([f[1] for f in found], pa.list_(pa.float64()))],
                    ["query_id", "ids", "scores"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in grouped(batches):
            ids, first = np.unique(rows.column(1).flatten().to_numpy(), return_index=True)
            scores = rows.column(2).flatten().to_numpy()[first]
            order = np.lexsort((ids, -scores))[:k]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(order), rows.column(0)[0].as_py(), np.int64)),
                 pa.array(np.arange(1, len(order) + 1, dtype=np.int32)), pa.array(ids[order]),
                 pa.array(scores[order])], ["query_id", "rank", "vec_id", "score"])

    placed = known.mapInArrow(place, "block bigint, query boolean, id bigint, vector array<double>, "
                              "cell bigint, likely binary")
    finds = placed.repartition("block").sortWithinPartitions("block", "query").mapInArrow(
        search, "query_id bigint, ids array<bigint>, scores array<double>")
    return finds.repartition("query_id").sortWithinPartitions("query_id").mapInArrow(
        merge, "query_id bigint, rank int, vec_id bigint, score double")


def runs(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.RecordBatch]:
    """Batches cut wherever one of their first columns changes."""
    for batch in batches:
        if len(batch):
            values = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(keys)]
            change = np.any([v[1:] != v[:-1] for v in values], axis=0)
            cuts = [0, *(np.flatnonzero(change) + 1).tolist(), len(batch)]
            yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]))


def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows that agree in their first column, together; they must be sorted by it."""
    held: list[pa.RecordBatch] = []
    for part in runs(batches, 1):
        if held and part.column(0)[0] != held[0].column(0)[0]:
            yield pa.concat_batches(held)
            held = []
        held.append(part)
    if held:
        yield pa.concat_batches(held)
