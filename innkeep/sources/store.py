"""An append-only, versioned Parquet table store with a commit log.

No transactional table format is assumed. Every write goes to a batch
folder of its own; a batch becomes visible only when a commit row naming it
is appended to the commit log. A ``replace`` commit supersedes earlier
batches of its table, an ``append`` commit adds to them, and a
``replace_parts`` commit supersedes some partitions of them. Readers see only
committed batches, so a job that dies mid-write leaves nothing visible and
its retry starts clean. Nothing is ever deleted: superseded batches stay on
disk until an operator removes them.

A commit row can carry a load mark (source table, largest id, largest date),
so a batch and its mark become visible together; a retry after a crash
never reloads rows that are already committed.
"""

from __future__ import annotations

import datetime as dt
import json
import threading
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType([
    T.StructField("commit_id", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("batch_path", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("source_table", T.StringType()),
    T.StructField("max_id", T.LongType()),
    T.StructField("max_date", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("notes", T.StringType()),
    T.StructField("schema_json", T.StringType()),
])


# JSON writers cut timestamps to milliseconds unless told otherwise.
JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
                "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

# Documents repeat their field names in every row, so compressed files take a fraction of the space.
# A reader can't split such a file; the row limit lets several tasks share a large table.
JSON_WRITE_OPTIONS = {**JSON_OPTIONS, "ignoreNullFields": "true", "compression": "gzip",
                      "maxRecordsPerFile": "1000000"}


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on whatever file system it names."""
    context = spark.sparkContext
    target = context._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(context._jsc.hadoopConfiguration()).exists(target)


# Partition column naming the batch folder of each row.
BATCH_COLUMN = "_batch"


class TableStore:
    """Tables under ``root``: ``root/data/<table>/_batch=<id>/`` plus ``root/_commits``."""

    def __init__(self, spark: SparkSession, root: str, file_format: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.file_format = file_format
        self._log_cache: list | None = None
        # Commits from concurrent writer threads append to the log one at a time.
        self._lock = threading.RLock()

    # ------------------------------------------------------------------ log
    @property
    def log_path(self) -> str:
        return f"{self.root}/_commits"

    def log(self) -> DataFrame:
        """Every commit row, as a DataFrame (empty when nothing was committed)."""
        if not path_exists(self.spark, self.log_path):
            return self.spark.createDataFrame([], COMMIT_SCHEMA)
        return (self.spark.read.schema(COMMIT_SCHEMA).option("recursiveFileLookup", "true")
                .parquet(self.log_path))

    def _commits(self) -> list[dict]:
        """The commit log in commit order; read once, then kept current by this writer."""
        with self._lock:
            if self._log_cache is None:
                rows = self.log().orderBy("commit_id").collect()  # one row per commit
                self._log_cache = [r.asDict() for r in rows]
            return list(self._log_cache)

    def refresh(self) -> None:
        """Forget the cached log, e.g. after another process committed."""
        self._log_cache = None

    def _append_commits(self, rows: list[dict]) -> None:
        with self._lock:
            self._append_locked(rows)

    def _append_locked(self, rows: list[dict]) -> None:
        self._commits()
        log = self._log_cache
        # Ids follow the clock (microseconds) and never repeat within a writer, so
        # commits made by separate jobs on other tables stay ordered and distinct.
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        clock = int(now.timestamp() * 1_000_000)
        next_id = max(max((r["commit_id"] for r in log), default=0) + 1, clock)
        records = []
        for i, row in enumerate(rows):
            record = {f.name: None for f in COMMIT_SCHEMA.fields}
            record.update({k: v for k, v in row.items() if k in record})
            record["commit_id"] = next_id + i
            record["committed_at"] = now
            records.append(record)
        frame = self.spark.createDataFrame(
            [tuple(r[f.name] for f in COMMIT_SCHEMA.fields) for r in records], COMMIT_SCHEMA)
        # A folder of its own for each commit: writers that share one would share, and at their
        # end delete, its temporary files.
        frame.coalesce(1).write.parquet(f"{self.log_path}/{next_id}-{uuid.uuid4().hex[:12]}")
        log.extend(records)

    # ---------------------------------------------------------------- reads
    def batches(self, table: str) -> list[str]:
        """Committed batch folders of ``table`` since its latest replace."""
        live: list[str] = []
        for row in self._commits():
            if row["table_name"] != table:
                continue
            if row["action"] == "replace":
                live = []
            if row["batch_path"]:
                live.append(row["batch_path"])
        return live

    def _live_commits(self, table: str) -> list[dict]:
        live: list[dict] = []
        for row in self._commits():
            if row["table_name"] != table:
                continue
            if row["action"] == "replace":
                live = []
            if row["batch_path"]:
                live.append(row)
        return live

    def has(self, table: str) -> bool:
        return any(r["table_name"] == table and r["action"] in ("replace", "append")
                   for r in self._commits())

    def read(self, table: str, schema: T.StructType | None = None) -> DataFrame | None:
        """The committed rows of ``table``; None when it was never written.

        The table folder is read once, with the batch folder as a partition
        column; the live batches become a partition filter, so uncommitted
        and superseded batches are never opened.
        """
        if not self.has(table):
            return None
        commits = [r for r in self._live_commits(table)]
        if schema is None:
            recorded = next((r["schema_json"] for r in reversed(self.commits_for(table)) if r["schema_json"]),
                            None)
            if recorded is None:
                raise ValueError(f"table {table!r} has no recorded schema")
            schema = T.StructType.fromJson(json.loads(recorded))
        live = [r["batch_path"].rsplit("/", 1)[-1].split("=", 1)[-1] for r in commits
                if r["batch_path"] and (r["rows"] or 0) > 0]
        if not live:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.format(self.file_format)
        if schema is not None:
            reader = reader.schema(schema)
        if self.file_format == "json":
            reader = reader.options(**JSON_OPTIONS)
        df = reader.load(f"{self.root}/data/{table}").where(F.col(BATCH_COLUMN).isin(live))
        for i, commit in enumerate(commits):
            if commit["action"] == "replace_parts":
                column, parts = json.loads(commit["notes"])
                earlier = [r["batch_path"].rsplit("=", 1)[-1] for r in commits[:i]]
                df = df.where(~(F.col(BATCH_COLUMN).isin(earlier) & F.col(column).isin(parts)))
        return df.drop(BATCH_COLUMN)

    # --------------------------------------------------------------- writes
    def _new_batch(self, table: str) -> str:
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
        return f"{self.root}/data/{table}/{BATCH_COLUMN}=b{stamp}x{uuid.uuid4().hex[:12]}"

    def write_batch(self, table: str, df: DataFrame, partition_by: list[str] | None = None,
                    sort_by: list[str] | None = None,
                    marks: dict[str, str | Column] | None = None,
                    metrics: dict[str, Column] | None = None) -> dict:
        """Write ``df`` to a fresh batch folder without committing it.

        Returns the folder, the row count and any marks, all observed during
        the single write pass. ``marks`` maps ``max_id``/``max_date`` to a
        column (or expression) whose maximum becomes that mark.
        """
        path = self._new_batch(table)
        exprs = [F.count(F.lit(1)).alias("rows")]
        for mark, column in (marks or {}).items():
            value = F.col(column) if isinstance(column, str) else column
            exprs.append(F.max(value).alias(mark))
        for name, aggregate in (metrics or {}).items():
            exprs.append(aggregate.alias(name))
        observation = Observation(f"write_{table}_{uuid.uuid4().hex[:8]}")
        observed = df.observe(observation, *exprs)
        if sort_by:
            observed = observed.sortWithinPartitions(*sort_by)
        writer = observed.write.mode("errorifexists").format(self.file_format)
        if self.file_format == "json":
            writer = writer.options(**JSON_WRITE_OPTIONS)
        if self.file_format == "parquet":
            writer = writer.option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        stats = observation.get
        result = {"batch_path": path, "rows": int(stats.get("rows") or 0), "schema_json": df.schema.json()}
        for mark in (marks or {}):
            result[mark] = stats.get(mark)
        for name in (metrics or {}):
            result[name] = stats.get(name)
        return result

    def commit(self, entries: list[dict]) -> None:
        """Make batches visible: one commit row per entry, appended together."""
        self._append_commits(entries)

    def replace(self, table: str, df: DataFrame, **options) -> dict:
        batch = self.write_batch(table, df, **{k: v for k, v in options.items()
                                               if k in ("partition_by", "sort_by", "marks")})
        entry = {"table_name": table, "action": "replace", "status": "Success", **batch}
        entry.update({k: v for k, v in options.items() if k in ("source_table", "run_id", "notes")})
        self.commit([entry])
        return entry

    def append(self, table: str, df: DataFrame, **options) -> dict:
        batch = self.write_batch(table, df, **{k: v for k, v in options.items()
                                               if k in ("partition_by", "sort_by", "marks")})
        entry = {"table_name": table, "action": "append", "status": "Success", **batch}
        entry.update({k: v for k, v in options.items() if k in ("source_table", "run_id", "notes")})
        if entry["rows"] == 0 and self.batches(table):
            entry["batch_path"] = None
        self.commit([entry])
        return entry

    def append_rows(self, table: str, rows: list[tuple], schema: T.StructType) -> None:
        """Append a few driver-side records (run rows, rule results) as one batch."""
        df = self.spark.createDataFrame(rows, schema).coalesce(1)
        self.append(table, df)

    def commits_for(self, table: str) -> list:
        return [r for r in self._commits() if r["table_name"] == table]
