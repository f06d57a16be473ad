"""Session helpers and the locations jobs write to.

Jobs never pick a machine-local folder on their own. Output goes under the
folder named by the ``pulseframe.output.dir`` setting, else under the
session's warehouse folder; lineage is cut in the checkpoint folder the
cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

DEFAULT_TZ = "America/Chicago"
OUTPUT_DIR_SETTING = "pulseframe.output.dir"


def build_session(master: str | None = None, app_name: str = "pulseframe", **conf: str) -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    On a cluster ``master`` stays ``None`` so that the submitter decides.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def output_dir(spark: SparkSession, *parts: str) -> str:
    """Folder for a job's tables: the output setting, else the warehouse folder.

    Raises on a cluster whose warehouse folder was left at its default, which is the driver's own disk.
    """
    root = spark.conf.get(OUTPUT_DIR_SETTING, None)
    if not root:
        context = spark.sparkContext
        if not context.master.startswith("local") and not context.getConf().contains("spark.sql.warehouse.dir"):
            raise ValueError(f"set {OUTPUT_DIR_SETTING} or spark.sql.warehouse.dir to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/pulseframe"
    return "/".join([root.rstrip("/"), *parts])


def run_dir(spark: SparkSession, *parts: str) -> str:
    """A new folder for one run of a job, so that runs never replace each other's tables."""
    return output_dir(spark, *parts, uuid4().hex)


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's checkpoint folder; one under the output folder only when unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or output_dir(spark, "_checkpoints")
    spark.sparkContext.setCheckpointDir(target)
    return spark.sparkContext.getCheckpointDir() or target


def stored_copy(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in a new folder below the checkpoint folder and return it as read from there.

    Readers take only the columns they use, which suits wide tables with several readers.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/{name}-{uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and return the copy."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
