"""Similarity join of documents by the Jaccard similarity of their runs of five words.

1. Equal texts are one text with a number of copies.
2. Texts that agree in a band of MinHash values are candidates; bands are many enough to miss a
   pair at the threshold with a probability below 0.0001. Connected candidates form a family.
3. A family is compared in blocks of bounded size. MinHash values are compared a few at a time,
   and a pair is dropped once the posterior probability that it reaches the threshold falls below
   a tolerance. The pairs left are verified on their whole sets of runs.
4. A block passes on how many links each text has and which texts they connect, never the pairs,
   so a family of thousands of near copies gives thousands of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.llm.batches import id_and_text, map_texts
from innkeep.llm.components import connected_components, prepare_checkpoints
from innkeep.llm.shingles import mixed, shingle_set

BANDS, BAND_VALUES = 28, 5
#: MinHash values compared before each look at the posterior probability.
STEP = 14
#: Texts of a family in one block; a task compares two blocks.
BLOCK = 400
_SEEDS = np.random.default_rng(7).integers(1, 2**32, (2, BANDS * BAND_VALUES), np.uint32)


def signature(shingles: np.ndarray) -> np.ndarray:
    """MinHash values of a set of hashes."""
    low = np.full(BANDS * BAND_VALUES, 2**32 - 1, np.uint32)
    folded = (shingles >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(folded), 4096):
        part = (folded[start:start + 4096, None] ^ _SEEDS[0]) * (_SEEDS[1] | np.uint32(1))
        np.minimum(low, part.min(axis=0), out=low)
    return low


def band_keys(values: np.ndarray) -> np.ndarray:
    """One key for each band of a signature."""
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in values.reshape(BANDS, BAND_VALUES).T:
        keys = mixed(keys ^ column.astype(np.uint64)) + np.uint64(1)
    return keys.view(np.int64)


@lru_cache
def needed_matches(threshold: float, tolerance: float) -> list[int]:
    """Least matches, by number of values compared, that keep a pair.

    With a uniform prior and m of n values equal, the similarity is distributed as
    Beta(m + 1, n - m + 1); a pair stays while its mass above the threshold is within tolerance.
    """
    grid = (np.arange(4000) + 0.5) / 4000
    above, out = grid >= threshold, [0]
    for n in range(1, BANDS * BAND_VALUES + 1):
        for m in range(out[-1], n + 1):
            density = m * np.log(grid) + (n - m) * np.log1p(-grid)
            density = np.exp(density - density.max())
            if density[above].sum() >= tolerance * density.sum():
                break
        out.append(m)
    return out


def links(sets: list[np.ndarray], first: int, threshold: float,
          tolerance: float) -> Iterator[tuple[int, np.ndarray]]:
    """For each text the later ones that are similar.

    Texts from position ``first`` on are compared with those before it only, or, if it is 0, all
    texts with each other.
    """
    signatures = np.array([signature(s) for s in sets])
    sizes = np.array([len(s) for s in sets])
    ends = np.r_[0, np.cumsum(sizes)]
    local, flat = np.unique(np.concatenate(sets), return_inverse=True)
    marked = np.zeros(len(local), bool)
    needed = needed_matches(threshold, tolerance)
    for i in range(first or len(sets)):
        others = np.arange(first or i + 1, len(sets))
        shorter = np.minimum(sizes[others], sizes[i])
        others = others[shorter >= threshold * np.maximum(sizes[others], sizes[i]) - 1e-9]
        matches = np.zeros(len(others), int)
        for n in range(0, signatures.shape[1], STEP):
            if not len(others):
                break
            equal = signatures[others, n:n + STEP] == signatures[i, n:n + STEP]
            matches += equal.sum(axis=1)
            keep = matches >= needed[n + equal.shape[1]]
            others, matches = others[keep], matches[keep]
        if len(others):
            own = flat[ends[i]:ends[i + 1]]
            marked[own] = True
            shared = np.array([np.count_nonzero(marked[flat[ends[j]:ends[j + 1]]])
                               for j in others])
            marked[own] = False
            union = sizes[others] + sizes[i] - shared
            yield i, others[shared >= threshold * union - 1e-9]


def compare_block(rows: list[tuple], threshold: float, tolerance: float) -> list[tuple]:
    """(text, root, links) for each text of one task that is similar to another."""
    rows.sort(key=lambda r: r[1])
    first = sum(r[1] == rows[0][1] for r in rows)
    first = 0 if first == len(rows) else first
    sets = [np.frombuffer(r[4], np.uint64) for r in rows]
    copies = np.array([r[3] for r in rows])
    root, count = list(range(len(rows))), np.zeros(len(rows), int)

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    for i, others in links(sets, first, threshold, tolerance):
        count[i] += copies[others].sum()
        count[others] += copies[i]
        for j in {top(j) for j in others.tolist()}:
            low, high = sorted((top(i), j))
            root[high] = low
    return [(r[2], rows[top(i)][2], int(n)) for i, (r, n) in enumerate(zip(rows, count)) if n]


def similar_documents(docs: DataFrame, threshold: float = 0.8, tolerance: float = 1e-6,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Class and number of links of every document: id, ``class_id``, ``n_links``.

    Two documents are linked if their sets of runs of five words have at least the given Jaccard
    similarity; ``n_links`` counts a document's partners, copies included. Linked documents share
    a class, named by its least id. A text of one to four words is a single run; texts without
    words, null ones too, are like no other and their class is their own id. Repeated rows count
    as copies, and other columns of the input are left out.
    """
    prepare_checkpoints(docs)
    keyed = id_and_text(docs, id_col, text_col).withColumn("key", F.unhex(F.md5("text")))

    def bands(texts: list[str]) -> dict[str, pa.Array]:
        sets = [shingle_set(t) for t in texts]
        return {"bands": pa.array([band_keys(signature(s)) if len(s) else None for s in sets],
                                  pa.list_(pa.int64()))}

    rows = map_texts(keyed, bands, "bands array<bigint>").checkpoint()
    texts = rows.where("bands IS NOT NULL").groupBy("key").agg(
        F.count("*").alias("copies"), F.first("bands").alias("bands"))
    banded = texts.select("key", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("key").alias("least"), F.count("*").alias("n"))
    edges = banded.join(shared.where("n > 1"), "band").select("key", "least")
    families = connected_components(edges).withColumnRenamed("node", "key")

    blocks = families.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = families.join(blocks, "root").join(texts.select("key", "copies"), "key").withColumn(
        "block", F.pmod(F.xxhash64("key"), "blocks").cast("int"))

    def sets(texts: list[str]) -> dict[str, pa.Array]:
        return {"shingles": pa.array([shingle_set(t).tobytes() for t in texts], pa.binary())}

    once = keyed.join(members, "key").select("key", "text", "root", "block", "blocks", "copies")
    once = map_texts(once.dropDuplicates(["key"]), sets, "shingles binary")
    # Each two blocks of a family meet in one task, and each block meets itself.
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.xxhash64(
        "root", F.least("block", other), F.greatest("block", other)))
    dealt = once.withColumn("task", F.explode(pairs)).select(
        "task", "block", "key", "copies", "shingles")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        out: list[tuple] = []

        def ready() -> pa.RecordBatch:
            found = list(zip(*out)) or [[], [], []]
            out.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(found, (pa.binary(), pa.binary(), pa.int64()))],
                ["key", "linked", "n_links"])

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if held and row[0] != held[0][0]:
                    if len(held) > 1:
                        out.extend(compare_block(held, threshold, tolerance))
                    held = []
                held.append(row)
            yield ready()
        if len(held) > 1:
            out.extend(compare_block(held, threshold, tolerance))
        yield ready()

    found = dealt.repartition("task").sortWithinPartitions("task").mapInArrow(
        compare, "key binary, linked binary, n_links bigint").checkpoint()
    classes = connected_components(found.select("key", "linked"))
    linked = found.groupBy("key").agg(F.sum("n_links").alias("n_links")).join(
        classes.withColumnRenamed("node", "key"), "key")

    sized = rows.where("bands IS NOT NULL").groupBy("key").agg(
        F.count("*").alias("copies"), F.min("id").alias("least_id"))
    sized = sized.join(linked, "key", "left").withColumn("root", F.coalesce("root", "key"))
    named = sized.groupBy("root").agg(F.min("least_id").alias("class_id"))
    result = sized.join(named, "root").select(
        "key", "class_id", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return rows.select("id", F.when(F.col("bands").isNotNull(), F.col("key")).alias("key")).join(
        result, "key", "left").select(
        F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Keep of each class of similar documents only the one with the least id.

    All columns stay. Rows without an id are kept, rows repeated under one id become one.
    """
    kept = similar_documents(docs, id_col=id_col).where(F.col("class_id") == F.col(id_col))
    known = docs.where(F.col(id_col).isNotNull()).join(
        kept.select(id_col).distinct(), id_col, "left_semi").dropDuplicates([id_col])
    return known.select(docs.columns).unionByName(docs.where(F.col(id_col).isNull()))
