"""Loading the withholding tables with their declared schemas.

Each table lives at ``<root>/<name>.parquet`` (a file or a directory of
files, possibly partitioned). Reads check the file schema against the
declaration: a missing column or a changed type fails the read instead of
silently yielding nulls. Only the declared columns are selected, so column
pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from gainsledger.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """A table on disk lacks a declared column or stores it with another type."""


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def _compatible(found: T.DataType, declared: T.DataType) -> bool:
    if found == declared:
        return True
    # Timestamps written without a zone may be read either way by older writers.
    stamps = (T.TimestampType, T.TimestampNTZType)
    return isinstance(found, stamps) and isinstance(declared, stamps)


def check_schema(df: DataFrame, declared: T.StructType, name: str) -> None:
    found = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in declared.fields if f.name not in found]
    if missing:
        raise SchemaMismatch(f"{name}: missing column(s) {missing}")
    wrong = [
        f"{f.name} is {found[f.name].simpleString()}, expected {f.dataType.simpleString()}"
        for f in declared.fields
        if not _compatible(found[f.name], f.dataType)
    ]
    if wrong:
        raise SchemaMismatch(f"{name}: " + "; ".join(wrong))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one withholding table with its declared columns, in declared order."""
    declared = SCHEMAS[name]
    df = spark.read.parquet(table_path(root, name))
    check_schema(df, declared, name)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in declared.fields])


class Tables:
    """Lazy accessors for the tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)


def stream_table(spark: SparkSession, root: str, name: str, files_per_batch: int = 1000) -> DataFrame:
    """Reads one withholding table as a stream of its files, with its declared
    columns. New files dropped into the table's folder arrive as new
    micro-batches of up to `files_per_batch` files; each file is read once,
    tracked by the query's checkpoint.
    A table stored as a single file is streamed from its parent folder with a
    file-name filter."""
    declared = SCHEMAS[name]
    path = table_path(root, name)
    found = spark.read.parquet(path).schema
    check_schema(spark.createDataFrame([], found), declared, name)
    reader = spark.readStream.schema(found).option("maxFilesPerTrigger", files_per_batch)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        df = reader.parquet(path)
    else:
        df = reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in declared.fields])


def register_views(spark: SparkSession, root: str, prefix: str = "") -> list[str]:
    """Registers every withholding table under `root` as a temporary view
    named `<prefix><table>`, with its declared columns, so analysts can query
    them with `spark.sql`. Returns the view names."""
    names = []
    for name in SCHEMAS:
        read_table(spark, root, name).createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    return names
