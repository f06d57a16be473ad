"""Stored record tables.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a folder of part files). Column pruning and filters reach the
Parquet scan because every job selects from these readers lazily.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from zlib import crc32

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pulseframe.operators.versions import newest_per_key
from pulseframe.schemas import DATASETS, record_key


def prune(schema: StructType, leaves: Sequence[str], prefix: str = "") -> list[Column]:
    """Columns keeping only ``leaves`` of ``schema``, in schema order, structs rebuilt."""
    wanted = list(dict.fromkeys(leaves))
    out = []
    for field in schema.fields:
        path = f"{prefix}{field.name}"
        if path in wanted:
            out.append(F.col(path).alias(field.name))
        elif isinstance(field.dataType, StructType) and any(w.startswith(path + ".") for w in wanted):
            out.append(F.struct(*prune(field.dataType, wanted, path + ".")).alias(field.name))
    return out


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def tables_state(spark: SparkSession, root: str) -> int:
    """Number that changes when a file of the record tables under ``root`` is added, replaced or removed."""
    configuration, state = spark._jsc.hadoopConfiguration(), []
    for name in DATASETS:
        path = spark._jvm.org.apache.hadoop.fs.Path(table_path(root, name))
        files = path.getFileSystem(configuration).listFiles(path, True)
        while files.hasNext():
            file = files.next()
            state.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return crc32(repr(sorted(state)).encode())


@dataclass(frozen=True)
class Tables:
    """The record and user tables under one folder."""

    spark: SparkSession
    root: str

    def read(self, name: str) -> DataFrame:
        df = self.spark.read.parquet(table_path(self.root, name))
        if name in DATASETS:
            # Align to the declared shape, so a stored table with extra or
            # reordered columns still gives the record layout.
            schema = DATASETS[name][0]
            if df.schema.simpleString() != schema.simpleString():
                df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
        return df

    def current(self, name: str, leaves: Sequence[str] | None = None) -> DataFrame:
        """Current version per record key of a record table.

        With ``leaves`` (top-level names or dotted paths such as
        ``score.strain``), only those fields are kept, before the newest
        version is picked, so the Parquet scan reads only those columns.
        Structs are rebuilt from the kept leaves.
        """
        df = self.read(name)
        key = record_key(name)
        if leaves is not None:
            df = df.select(*prune(df.schema, [key, "updated_at", *leaves]))
        return newest_per_key(df, [key])

    @property
    def cycles(self) -> DataFrame:
        return self.read("cycles")

    @property
    def recoveries(self) -> DataFrame:
        return self.read("recoveries")

    @property
    def sleeps(self) -> DataFrame:
        return self.read("sleeps")

    @property
    def workouts(self) -> DataFrame:
        return self.read("workouts")

    @property
    def profiles(self) -> DataFrame:
        return self.read("profiles")

    @property
    def body_measurements(self) -> DataFrame:
        return self.read("body_measurements")

    @property
    def api_pages(self) -> DataFrame:
        return self.read("api_pages")
