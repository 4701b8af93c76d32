"""Dense surrogate keys without funnelling a table through one task.

A global ``row_number()`` moves every row into a single partition, and
``monotonically_increasing_id`` alone leaves gaps. Instead rows are sorted in
range partitions, each keeps its position there, and a checkpoint fixes both.
Adding the row counts of the partitions before it makes the position global.
The driver holds one number per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.session import checkpoint_dir

# monotonically_increasing_id() holds the partition above these bits, the position below.
_POSITION_BITS = 33


def dense_row_numbers(df: DataFrame, order_cols: list[str], key_col: str, offset: int = 0,
                      partitions: int | None = None) -> DataFrame:
    """Add ``key_col`` = ``offset`` + position 1..n in the order of ``order_cols``.

    For any orderable columns, nulls first, ties allowed (tied rows are interchangeable).
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    count = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordering = [F.col(c).asc_nulls_first() for c in order_cols]
    placed = (df.repartitionByRange(count, *ordering).sortWithinPartitions(*ordering)
              .withColumn("_place", F.monotonically_increasing_id()).checkpoint())
    part = F.shiftright("_place", _POSITION_BITS).cast("int")
    sizes = dict(placed.groupBy(part).count().collect())
    starts, running = [], offset
    for i in range(max(sizes, default=0) + 1):
        starts.append(running)
        running += sizes.get(i, 0)
    position = F.col("_place").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    before = F.element_at(F.array(*map(F.lit, starts)), part + 1)
    return placed.withColumn(key_col, (before + position + 1).cast("long")).drop("_place")


def dense_keys(df: DataFrame, order_col: str, key_col: str, offset: int = 0,
               partitions: int | None = None) -> DataFrame:
    """Number a table by one unique column."""
    return dense_row_numbers(df, [order_col], key_col, offset, partitions)
