"""Intermediate results in the folder that the driver and all executors share.

Long jobs cut their lineage by writing a table below the session's checkpoint
folder and reading it back, so a lost executor costs the tasks it was running
and nothing earlier.
"""

from __future__ import annotations

import re
from uuid import uuid4

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.config import checkpoint_dir

BROADCAST_ROWS = 200_000


class Scratch:
    """Folders that one run of a job makes for itself; only these can be dropped again."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = f"{checkpoint_dir(spark).rstrip('/')}/{job}-{uuid4().hex}"
        self._made: dict[int, str] = {}

    def folder(self, name: str) -> str:
        """A new folder name that no earlier or parallel run uses."""
        return f"{self.root}/{name}-{uuid4().hex[:8]}"

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and return it as read from there."""
        path = self.folder(name)
        df.write.option("compression", "zstd").parquet(path)
        back = self.spark.read.schema(df.schema).parquet(path)
        self._made[id(back)] = path
        return back

    def drop(self, df: DataFrame) -> None:
        """Delete the table behind a frame that ``keep`` returned and nothing reads any more."""
        path = self._made.pop(id(df), None)
        if path:
            target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)


def small_enough(df: DataFrame, limit: int = BROADCAST_ROWS) -> bool:
    """Whether a frame of short rows has at most ``limit`` of them (reads no further than that)."""
    return df.limit(limit + 1).count() <= limit


def sized(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it is small, else as it is, for a shuffled join."""
    return F.broadcast(df) if small_enough(df, limit) else df


def file_at(path: str) -> tuple[FileSystem, str]:
    """File system and plain path of a file in a shared folder, for tasks that write or read files."""
    return FileSystem.from_uri(re.sub(r"^s3a:", "s3:", re.sub(r"^file:/+", "file:///", path)))


def write_file(path: str, data: bytes) -> None:
    files, plain = file_at(path)
    files.create_dir(plain.rsplit("/", 1)[0], recursive=True)
    with files.open_output_stream(plain) as out:
        out.write(data)


def read_file(path: str) -> bytes:
    files, plain = file_at(path)
    with files.open_input_stream(plain) as source:
        return source.read()
