"""The fields that documents of unknown shape really hold.

Documents are taken as text and read as variants, so a field shows up whether or not anyone
declared it. Each document is opened level by level inside its own row; only the paths leave it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A value found inside a document; elements of a list are no fields themselves.
FOUND = "array<struct<path:string,is_field:boolean,value:variant>>"


def as_documents(table: DataFrame) -> DataFrame:
    """Every row as one JSON text, ``document``, without its null fields."""
    return table.select(F.to_json(F.struct("*"), {"ignoreNullFields": "true"}).alias("document"))


def kind(value: Column) -> Column:
    """The kind of a variant value in one word: ``string``, ``bigint``, ``object``, ``array``, ..."""
    return F.lower(F.regexp_extract(F.schema_of_variant(value), "^[A-Za-z]+", 0))


def _inside(found: Column) -> Column:
    """The fields of all objects and the elements of all lists in an array of values."""
    def opened(x: Column) -> Column:
        fields = F.transform(F.map_entries(x.value.cast("map<string,variant>")), lambda e: F.struct(
            F.when(x.path == "", e.key).otherwise(F.concat(x.path, F.lit("."), e.key)).alias("path"),
            F.lit(True).alias("is_field"), e.value.alias("value")))
        elements = F.transform(x.value.cast("array<variant>"), lambda e: F.struct(
            F.concat(x.path, F.lit("[]")).alias("path"), F.lit(False).alias("is_field"), e.alias("value")))
        return (F.when(kind(x.value) == "object", fields).when(kind(x.value) == "array", elements)
                .otherwise(F.array().cast(FOUND)))

    return F.flatten(F.transform(found, opened))


def document_fields(collections: dict[str, DataFrame]) -> DataFrame:
    """How many documents of each collection hold each field, found from the documents alone.

    Takes frames with one JSON text per row in ``document``. A path joins nested names by dots and
    marks a list by ``[]`` before the fields of its elements. Empty strings, lists and objects count
    as held. A field with values of several kinds names them all. A text that is no JSON counts as
    a document without fields.
    """
    texts = reduce(DataFrame.union, (d.select(F.lit(c).alias("collection"), "document")
                                     for c, d in collections.items()))
    root = F.struct(F.lit("").alias("path"), F.lit(False).alias("is_field"),
                    F.try_parse_json("document").alias("value"))
    level = texts.select("collection", F.filter(F.array(root), lambda x: x.value.isNotNull()).alias("found"))
    counted = []
    while True:
        level = level.withColumn("found", _inside(F.col("found"))).where(F.size("found") > 0)
        if level.isEmpty():  # one look for each level of nesting
            break
        fields = F.filter("found", lambda x: x.is_field)
        held = F.transform(F.array_distinct(F.transform(fields, lambda x: x.path)), lambda p: F.struct(
            p.alias("path"), F.array_distinct(F.transform(F.filter(fields, lambda x: x.path == p),
                                                          lambda x: kind(x.value))).alias("kinds")))
        counted.append(level.select("collection", F.inline(held)).groupBy("collection", "path").agg(
            F.array_join(F.array_sort(F.array_distinct(F.flatten(F.collect_set("kinds")))), "|").alias("field_type"),
            F.count("*").alias("documents")))
    sizes = texts.groupBy("collection").agg(F.count("*").alias("size"))
    if not counted:
        return texts.sparkSession.createDataFrame(
            [], "collection string, path string, field_type string, documents bigint, share double")
    return reduce(DataFrame.union, counted).join(sizes, "collection").select(
        "collection", "path", "field_type", "documents", (F.col("documents") / F.col("size")).alias("share"))
