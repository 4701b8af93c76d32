"""Running a Python function over a table of texts, a bounded slice of rows at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows and text bytes of one slice; a longer text is a slice of its own.
SLICE_ROWS = 2000
SLICE_BYTES = 8_000_000


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the id and the text, under fixed names; a null text becomes an empty one.

    Whatever other columns the table has, they cannot clash with an operator's own.
    """
    return docs.select(F.col(id_col).alias("id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each piece holds few rows and little text.

    Python processes serve many tasks, so at the end unused memory goes back to the machine.
    """
    for batch in batches:
        start = size = 0
        lengths = pc.binary_length(batch.column(column)).to_pylist()
        for i, n in enumerate(lengths):
            if i > start and (i - start >= SLICE_ROWS or size + (n or 0) > SLICE_BYTES):
                yield batch.slice(start, i - start)
                start, size = i, 0
            size += n or 0
        if len(lengths) > start:
            yield batch.slice(start)
    pa.default_memory_pool().release_unused()


def map_texts(frame: DataFrame, function: Callable[[list[str]], dict[str, pa.Array]],
              schema: str) -> DataFrame:
    """Add columns computed from ``text``; every other column passes through, text is dropped.

    ``function`` takes the texts of a slice and returns an Arrow array for each new column, in
    the order of ``schema``.
    """
    kept = [c for c in frame.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            made = function(part.column("text").to_pylist())
            names = part.schema.names
            yield pa.RecordBatch.from_arrays(
                [*(part.column(names.index(c)) for c in kept), *made.values()], [*kept, *made])

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in frame.schema
                      if f.name != "text")
    return frame.mapInArrow(run, f"{types}, {schema}")


class BoundedCache(dict):
    """A dictionary that computes missing values and empties itself when it is full.

    Values of long keys are computed each time, so its size in memory is bounded too.
    """

    def __init__(self, compute: Callable, limit: int = 400_000) -> None:
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key):
        value = self.compute(key)
        if len(key) <= 64:
            if len(self) >= self.limit:
                self.clear()
            self[key] = value
        return value
