"""Raw table schemas and readers.

The shop exports four tables: the labelled order history, the batch of new
lines to score, outcome reports for scored lines and the colour lookup. They
are always read with an explicit schema so that a changed export fails loudly
instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_LINE_FIELDS = [
    T.StructField("order_item_id", T.LongType()),
    T.StructField("order_date", T.StringType()),
    T.StructField("delivery_date", T.StringType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("size", T.StringType()),
    T.StructField("color", T.StringType()),
    T.StructField("manufacturer_id", T.LongType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("salutation", T.StringType()),
    T.StructField("date_of_birth", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("creation_date", T.StringType()),
]

HISTORY_SCHEMA = T.StructType(_LINE_FIELDS + [T.StructField("return_shipment", T.IntegerType())])
BATCH_SCHEMA = T.StructType(_LINE_FIELDS + [T.StructField("received_at", T.TimestampType())])
OUTCOME_SCHEMA = T.StructType([
    T.StructField("order_item_id", T.LongType()),
    T.StructField("return_shipment", T.IntegerType()),
    T.StructField("reported_at", T.TimestampType()),
])
COLOR_MAP_SCHEMA = T.StructType([
    T.StructField("raw_color", T.StringType()),
    T.StructField("family", T.StringType()),
])

SCHEMAS = {
    "order_history": HISTORY_SCHEMA,
    "order_batch": BATCH_SCHEMA,
    "batch_outcomes": OUTCOME_SCHEMA,
    "color_map": COLOR_MAP_SCHEMA,
}

# Date formats of the two exports: ISO in the history, month/day/year in the
# batch file (leading zeros optional).
HISTORY_DATE_FORMAT = "yyyy-MM-dd"
BATCH_DATE_FORMAT = "M/d/yyyy"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the shop's Parquet tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_delimited(spark: SparkSession, path: str, name: str, sep: str = ";") -> DataFrame:
    """Read a delimited text export (``;`` for the history, tab for the batch)."""
    return (spark.read.schema(SCHEMAS[name]).option("header", True).option("sep", sep)
            .csv(path))


def _store(spark: SparkSession, path: str):
    """(the path as its file system knows it, that file system)."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    place, store = _store(spark, path)
    return store.exists(place)


def table_files(spark: SparkSession, data_dir: str, name: str) -> list[tuple[str, int, int]]:
    """Path, size and time of every data file of a table, those in subfolders included."""
    place, store = _store(spark, table_path(data_dir, name))
    files = []
    if store.exists(place):
        found = store.listFiles(place, True)
        while found.hasNext():
            f = found.next()
            if not f.getPath().getName().startswith(("_", ".")):
                files.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return sorted(files)


def table_version(spark: SparkSession, data_dir: str) -> tuple:
    """All files of the shop's tables: changes whenever rows are added or replaced."""
    return tuple(f for name in SCHEMAS for f in table_files(spark, data_dir, name))
