"""How the sources of a language differ in their choice of words, ranked exactly.

Each source's terms have smoothed frequencies in billionths. A measure of divergence adds up over
terms, so it tells how far two sources are apart, and which terms set a source off from its
language as a whole.

The measure of a term depends only on how often it occurs in the source and in the language. Terms
with the same two counts form a *cell*, so the measure is worked out once for each cell, not for
each term. Cells of equal value are merged and ranked by the number of terms that they hold; only
those that reach into the top ranks are opened, and their terms put in order.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innkeep.llm.batches import slices
from innkeep.llm.components import prepare_checkpoints

#: Terms that fewer documents of a language hold are left out.
MIN_DOCUMENTS = 10
TOP_TERMS = 10
SCALE = 1_000_000_000

#: ASCII letters become lower case and all other ASCII characters blanks; the rest stays.
_LETTERS = bytes(ord(chr(b).lower()) if chr(b).isalpha() or b > 127 else 32
                 for b in range(128)) + bytes(range(128, 256))
#: Different terms that a task counts before it sends them on.
HELD_TERMS = 300_000


def terms(text: bytes) -> list[bytes]:
    """Stretches of ASCII letters, in lower case, and non-ASCII characters of a UTF-8 text."""
    return text.translate(_LETTERS).split()


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term by language and source, and its documents by language.

    The empty term occurs nowhere, but lists all sources, so that one without terms is known.
    """
    held: dict[str, dict[str, Counter]] = {}
    documents: dict[str, Counter] = {}

    def counted() -> Iterator[pa.RecordBatch]:
        for lang, sources in held.items():
            place: dict[bytes, int] = {}
            row = [place.setdefault(t, len(place)) for times in sources.values() for t in times]
            sizes = [len(times) for times in sources.values()]
            order = np.argsort(row, kind="stable")
            ends = np.searchsorted(np.array(row)[order], np.arange(len(place) + 1))
            named = pa.array(list(sources), pa.string()).take(pa.array(
                np.repeat(np.arange(len(sizes)), sizes)[order]))
            times = np.fromiter((n for times in sources.values() for n in times.values()),
                                np.int64, len(row))[order]
            cells = pa.StructArray.from_arrays([named, pa.array(times)], ["source", "n"])
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(place), pa.string()),
                 pa.array(list(place), pa.binary()).cast(pa.string()),
                 pa.array([documents[lang][t] for t in place], pa.int64()),
                 pa.ListArray.from_arrays(ends.astype(np.int32), cells)],
                ["lang", "term", "docs", "counts"])
        held.clear()
        documents.clear()

    for part in slices(batches):
        columns = (part.column("lang"), part.column("source"), part.column("text").cast(pa.binary()))
        for lang, source, text in zip(*(c.to_pylist() for c in columns)):
            found = terms(text)
            sources = held.setdefault(lang, {})
            if source not in sources:
                sources[source] = Counter({b"": 0})
            sources[source].update(found)
            documents.setdefault(lang, Counter()).update(set(found))
        if sum(map(len, documents.values())) > HELD_TERMS:
            yield from counted()
    yield from counted()


def term_table(docs: DataFrame, min_documents: int, lang_col: str, source_col: str,
               text_col: str) -> DataFrame:
    """A row for each term kept in a language: ``lang``, ``term``, ``total`` and ``counts``.

    ``counts`` holds its number in each source that has it. The empty term lists all sources.
    """
    columns = {"lang": lang_col, "source": source_col, "text": text_col}
    named = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(n) for n, c in columns.items()))
    key = ["lang", "term"]
    # Dealt out by term once; all that follows finds its rows in place.
    counted = named.mapInArrow(count_terms, "lang string, term string, docs bigint, "
                                            "counts array<struct<source:string,n:bigint>>")
    counted = counted.repartition(*key)
    # Rare terms are most of the vocabulary and go before the counts are opened.
    everywhere = F.sum("docs").over(Window.partitionBy(*key))
    kept = counted.withColumn("docs", everywhere).where(
        (F.col("docs") >= min_documents) | (F.col("term") == ""))
    by_source = kept.select(*key, F.inline("counts")).groupBy(*key, "source").agg(
        F.sum("n").alias("n"))
    return by_source.groupBy(*key).agg(F.sum("n").alias("total"),
                                       F.collect_list(F.struct("source", "n")).alias("counts"))


def frequency(count: Column, size: Column, vocabulary: Column) -> Column:
    """Smoothed share of a term in billionths, exact however large the counts are."""
    below = size + 2 * vocabulary
    wide = F.call_function("div", F.lit(SCALE).cast("decimal(10,0)") * (count + 2).cast(
        "decimal(19,0)"), below.cast("decimal(19,0)"))
    return F.when(count < SCALE, F.call_function("div", SCALE * (count + 2), below)).otherwise(
        wide) + 1


def divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Divergence between any two sources of a language, summed over the terms of a task.

    A row is a term: the places of the sources that have it, its frequencies there, and the
    frequency that it has in each source without it.
    """
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        for lang in dict.fromkeys(langs):
            rows = batch.filter(pa.array(langs == lang))
            absent = np.array(rows.column("absent")[0].as_py())
            total = sums.setdefault(lang, np.zeros((len(absent),) * 2, np.int64))
            size = max(1, 1_000_000 // len(absent))
            for start in range(0, len(rows), size):
                block = rows.slice(start, size)
                p = np.tile(absent, (len(block), 1))
                places = block.column("places")
                p[np.repeat(np.arange(len(block)), places.value_lengths().to_numpy()),
                  places.flatten().to_numpy()] = block.column("p").flatten().to_numpy()
                for a in range(len(absent) - 1):
                    q, rest = p[:, a:a + 1], p[:, a + 1:]
                    total[a, a + 1:] += ((rest - q)**2 // (rest + q)).sum(0)
    for lang, total in sums.items():
        a, b = np.triu_indices(len(total), 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(a), pa.string()), pa.array(a, pa.int32()),
             pa.array(b, pa.int32()), pa.array(total[a, b])], ["lang", "a", "b", "value"])


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS,
                      top: int = TOP_TERMS, lang_col: str = "lang", source_col: str = "source",
                      text_col: str = "text") -> DataFrame:
    """How each source of a language diverges from the others, and by which terms.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. In part ``pair`` the
    items are all other sources of the language, the most different first. In part ``term`` they
    are the ``top`` terms that the source uses most beyond the language's own habit. Equal values
    rank by the item's UTF-8 bytes.

    Null languages, sources and texts count as empty strings. A language with no term in enough
    documents has pairs of value 0 and no terms, a source alone in its language has no pairs, and
    an empty table gives no rows. Repeated rows count each time; other columns play no part.
    """
    prepare_checkpoints(docs)
    table = term_table(docs, min_documents, lang_col, source_col, text_col).checkpoint()
    in_source = table.select("lang", "term", "total", F.explode("counts").alias("c")).select(
        "lang", "term", "total", "c.source", "c.n")
    sizes = in_source.groupBy("lang", "source").agg(F.sum("n").alias("size"))
    langs = table.groupBy("lang").agg(F.sum("total").alias("lang_size"),
                                      F.count_if(F.col("term") != "").alias("vocabulary"))
    groups = sizes.join(langs, "lang").checkpoint()

    # Terms: a cell is a pair of counts, in the source and in the language.
    own = ["lang", "source"]
    known = in_source.where("term != '' AND n > 0")
    cells = known.groupBy(*own, "n", "total").agg(F.count("*").alias("held")).join(groups, own)
    p, q = (frequency(F.col(n), F.col(size), F.col("vocabulary"))
            for n, size in (("n", "size"), ("total", "lang_size")))
    valued = cells.withColumns({"p": p, "q": q}).where("p > q").select(
        *own, "n", "total", "held", divergence(F.col("p"), F.col("q")).alias("value"))
    merged = valued.groupBy(*own, "value").agg(F.sum("held").alias("held"))
    best = Window.partitionBy(*own).orderBy(F.desc("value"))
    # Every value holds a term at least, so no more values than ranks can count.
    ranked = merged.withColumn("place", F.row_number().over(best)).where(F.col("place") <= top)
    before = F.sum("held").over(best.rowsBetween(Window.unboundedPreceding, 0)) - F.col("held")
    opened = ranked.withColumn("before", before).where(F.col("before") < top).select(*own, "value")
    items = known.join(valued.join(opened, [*own, "value"]), [*own, "n", "total"]).select(
        *own, F.lit("term").alias("part"), F.col("term").alias("item"), "value")
    order = Window.partitionBy(*own).orderBy(F.desc("value"), "item")
    items = items.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)

    # Pairs of sources: all terms count, also those that only one of the two has, or neither.
    sides = groups.groupBy("lang").agg(
        F.first("vocabulary").alias("vocabulary"),
        F.array_sort(F.collect_list(F.struct("source", "size"))).alias("sides"))
    sides = sides.withColumn("names", F.col("sides.source"))
    rows = table.where("term != ''").join(sides, "lang")
    at = lambda c: F.array_position("names", c.source).cast("int")
    share = lambda n, side: frequency(n, side.size, F.col("vocabulary"))
    rows = rows.select(
        "lang", F.transform("counts", lambda c: at(c) - 1).alias("places"),
        F.transform("counts", lambda c: share(c.n, F.element_at("sides", at(c)))).alias("p"),
        F.transform("sides", lambda s: share(F.lit(0), s)).alias("absent"))
    apart = rows.mapInArrow(distances, "lang string, a int, b int, value bigint").groupBy(
        "lang", "a", "b").agg(F.sum("value").alias("value"))
    named = sides.select("lang", F.posexplode("names").alias("a", "source"), "names").select(
        "lang", "a", "source", F.posexplode("names").alias("b", "item")).where("a != b")
    pairs = named.withColumns({"a": F.least("a", "b"), "b": F.greatest("a", "b")}).join(
        apart, ["lang", "a", "b"], "left")
    pairs = pairs.select(*own, F.lit("pair").alias("part"), "item",
                         F.coalesce("value", F.lit(0)).alias("value"))
    pairs = pairs.withColumn("rank", F.row_number().over(order))
    return pairs.unionByName(items)
