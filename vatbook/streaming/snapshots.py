"""Versioned snapshots of a table that micro-batches replace.

Every attempt to write a snapshot gets a folder of its own, and a marker row
names it once it is complete. A batch that is replayed after a stop starts
from the snapshot before it and its new attempt takes the place of the old
one, so a replay leaves no row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vatbook.plans.outputs import new_run_id, path_exists


class Snapshots:
    """The snapshots under one folder, each made by one micro-batch (epoch)."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def latest(self, before: int | None = None) -> DataFrame | None:
        """The newest complete snapshot, or the newest of the epochs before the given one."""
        if not path_exists(self.spark, f"{self.path}/markers"):
            return None
        markers = self.spark.read.schema("epoch long, attempt string").parquet(f"{self.path}/markers")
        if before is not None:
            markers = markers.where(F.col("epoch") < before)
        newest = markers.agg(F.max_by("attempt", F.struct("epoch", "attempt"))).first()[0]
        return None if newest is None else self.spark.read.parquet(f"{self.path}/{newest}")

    def write(self, rows: DataFrame, epoch: int) -> None:
        """Write the epoch's snapshot; readers see it once it is whole."""
        attempt = f"attempt-{new_run_id()}"
        rows.write.parquet(f"{self.path}/{attempt}")
        marker = self.spark.range(1).select(F.lit(epoch).cast("long").alias("epoch"), F.lit(attempt).alias("attempt"))
        marker.write.mode("append").parquet(f"{self.path}/markers")
