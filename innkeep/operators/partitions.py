"""How many tasks share a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Source files, compressed and in columns, grow many times over when their rows are sorted in memory.
TASK_BYTES = 8 * 1024 * 1024
# Spark gives frames that aren't read from files a size near the largest long.
UNKNOWN_BYTES = 2 ** 50


def tasks_for(table: DataFrame) -> int:
    """Tasks to share the rows of a source table: as many as the session sets for shuffles, at least.

    Large tables get more, one for every ``TASK_BYTES`` of their files, so a task's memory doesn't
    grow with the table. Nothing is read for this. ``table`` may be filtered or semi-joined.
    """
    least = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return least if size >= UNKNOWN_BYTES else max(least, -(-size // TASK_BYTES))


def spread(df: DataFrame, *columns: str, tasks: int | None = None) -> DataFrame:
    """Deal rows by ``columns`` to ``tasks``, or to as many as the session sets for shuffles.

    Adaptive execution merges shuffle partitions by their compressed size. Narrow rows compress so
    well that a few tasks would get most of a large table, and sort or hash all of it at once.
    """
    return df.repartition(tasks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)
