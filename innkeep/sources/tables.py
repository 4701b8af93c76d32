"""Lazy access to the source tables of one extract."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from innkeep.sources.schemas import DOCUMENT_TABLES, SOURCE_SCHEMAS, SOURCE_TABLES


class Sources:
    """The twelve source tables, read on first use.

    Each table is a lazy DataFrame; nothing is scanned until a job runs, and
    Catalyst prunes columns and pushes filters into each scan.
    """

    def __init__(self, spark: SparkSession, loader: Callable[[str], DataFrame]):
        self.spark = spark
        self._loader = loader
        self._frames: dict[str, DataFrame] = {}

    @classmethod
    def parquet(cls, spark: SparkSession, directory: str) -> "Sources":
        """Sources stored as ``<directory>/<table>.parquet``."""
        base = directory.rstrip("/")

        def load(name: str) -> DataFrame:
            return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(f"{base}/{name}.parquet")

        return cls(spark, load)

    @classmethod
    def exports(cls, spark: SparkSession, relational_dir: str, documents_dir: str,
                documents_format: str = "json") -> "Sources":
        """Relational extracts as Parquet, gift-shop documents as JSON lines (or another format).

        Documents are read with their declared schema, so fields a document
        lacks come back null, exactly like fields that are present but null.
        """
        rel, docs = relational_dir.rstrip("/"), documents_dir.rstrip("/")

        def load(name: str) -> DataFrame:
            if name in DOCUMENT_TABLES:
                return (spark.read.schema(SOURCE_SCHEMAS[name]).format(documents_format)
                        .load(f"{docs}/{name}"))
            return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(f"{rel}/{name}.parquet")

        return cls(spark, load)

    @classmethod
    def frames(cls, spark: SparkSession, frames: Mapping[str, DataFrame]) -> "Sources":
        """Sources given as DataFrames; missing tables are empty."""
        held = dict(frames)

        def load(name: str) -> DataFrame:
            if name in held:
                return held[name]
            return spark.createDataFrame([], SOURCE_SCHEMAS[name])

        return cls(spark, load)

    @classmethod
    def jdbc(cls, spark: SparkSession, url: str, properties: Mapping[str, str],
             partitioning: Mapping[str, tuple[str, int, int, int]] | None = None) -> "Sources":
        """Relational tables over JDBC; connection options come from the caller.

        ``partitioning`` maps a table to ``(column, lower, upper, partitions)``
        so large tables are read by parallel range queries.
        """
        parts = dict(partitioning or {})

        def load(name: str) -> DataFrame:
            if name in parts:
                column, lower, upper, count = parts[name]
                return spark.read.jdbc(url, name, column=column, lowerBound=lower,
                                       upperBound=upper, numPartitions=count,
                                       properties=dict(properties))
            return spark.read.jdbc(url, name, properties=dict(properties))

        return cls(spark, load)

    def table(self, name: str) -> DataFrame:
        if name not in SOURCE_SCHEMAS:
            raise KeyError(f"unknown source table {name!r}")
        if name not in self._frames:
            self._frames[name] = self._loader(name)
        return self._frames[name]

    def replace(self, **frames: DataFrame) -> "Sources":
        """A copy with some tables swapped for other DataFrames."""
        current = self

        def load(name: str) -> DataFrame:
            return frames[name] if name in frames else current.table(name)

        return Sources(self.spark, load)

    def names(self) -> tuple[str, ...]:
        return SOURCE_TABLES

    hotel = property(lambda self: self.table("hotel"))
    guest = property(lambda self: self.table("guest"))
    stay_event = property(lambda self: self.table("stay_event"))
    folio = property(lambda self: self.table("folio"))
    folio_line = property(lambda self: self.table("folio_line"))
    staff = property(lambda self: self.table("staff"))
    paycheck = property(lambda self: self.table("paycheck"))
    hotel_amenity = property(lambda self: self.table("hotel_amenity"))
    gift_shop = property(lambda self: self.table("gift_shop"))
    gift_product = property(lambda self: self.table("gift_product"))
    gift_order = property(lambda self: self.table("gift_order"))
    shopper = property(lambda self: self.table("shopper"))
