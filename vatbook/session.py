"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings a close job expects; AQE re-plans joins and coalesces partitions at runtime.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  driver_memory: str = "8g", **conf) -> SparkSession:
    """A session for local runs and tests, with the settings the jobs expect.

    In local mode the executors live in the driver JVM, so driver_memory is
    the memory of the whole run.
    """
    builder = (SparkSession.builder.master(master)
               .config("spark.driver.memory", driver_memory)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by spark.checkpoint.dir.

    When the session names none (a local run or a test), a fresh local folder
    is made and registered, so lineage cuts and job outputs still have a home.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path and not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the whole cluster shares")
    if not path:
        path = tempfile.mkdtemp(prefix="vatbook-")
        spark.conf.set("spark.checkpoint.dir", path)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def work_path(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/vatbook/{job}/{uuid.uuid4().hex}"


def number_rows(table: DataFrame, path: str) -> DataFrame:
    """The table with a number for each row, _row, written to a new folder and read back.

    Numbers follow from how files are split, which changes with the cores
    present. Written once, they are the same in every later job.
    """
    table.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path, compression="zstd")
    return table.sparkSession.read.parquet(path)


def table_path(base: str, name: str) -> str:
    """Location of a named Parquet table under a tables folder."""
    return os.path.join(base, f"{name}.parquet")
