"""Master data kept current as edits and import files arrive."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vatbook.operators import masters as M
from vatbook.plans.outputs import new_run_id, path_exists
from vatbook.session import work_path
from vatbook.sources.tables import read_table, stream_table
from vatbook.streaming.arrival import run_stream
from vatbook.streaming.snapshots import Snapshots


def master_edit_stream(spark: SparkSession, base: str, output_dir: str | None = None,
                       max_files: int | None = None) -> DataFrame:
    """Both masters after every hand edit, applied as edits arrive, late ones included.

    Each micro-batch upserts the snapshot: per (kind, code) the edit with the
    greatest (saved_at, edit_id) wins, so an edit arriving late never
    overwrites a newer one already applied. A batch replayed after a stop
    starts from the snapshot before it. A micro-batch takes all files that
    have arrived, or max_files of them.
    """
    out = output_dir or work_path(spark, "master_edit_stream")
    snapshots = Snapshots(spark, os.path.join(out, "snapshots"))
    initial = M.masters_union(read_table(spark, base, "customer_master"),
                              read_table(spark, base, "supplier_master")).select(
        "kind", "code", *M.FIELDS, F.lit(None).cast("long").alias("last_edit_id"),
        F.lit(None).cast("timestamp_ntz").alias("last_saved_at"))

    def handle(batch: DataFrame, epoch: int) -> None:
        prev = snapshots.latest(before=epoch)
        prev = initial if prev is None else prev
        best = (M.edit_values(batch).groupBy("kind", "code")
                .agg(F.max_by(F.struct(*M.FIELDS, "edit_id", "saved_at"), F.struct("saved_at", "edit_id")).alias("e")))
        merged = prev.join(best, ["kind", "code"], "full_outer")
        newer = F.col("e").isNotNull() & (
            F.col("last_edit_id").isNull()
            | (F.struct(F.col("e.saved_at"), F.col("e.edit_id"))
               > F.struct(F.col("last_saved_at"), F.col("last_edit_id"))))
        snapshots.write(merged.select(
            "kind", "code",
            *[F.when(newer, F.col(f"e.{f}")).otherwise(F.col(f)).alias(f) for f in M.FIELDS],
            F.when(newer, F.col("e.edit_id")).otherwise(F.col("last_edit_id")).alias("last_edit_id"),
            F.when(newer, F.col("e.saved_at")).otherwise(F.col("last_saved_at")).alias("last_saved_at")), epoch)

    run_stream(spark, stream_table(spark, base, "record_edits", max_files), handle, os.path.join(out, "_checkpoint"))
    final = snapshots.latest()
    final = initial if final is None else final
    return final.select("kind", "code", *M.FIELDS, "last_edit_id")


IMPORTED_SCHEMA = T.StructType([
    *[T.StructField(n, T.StringType()) for n in ("kind", "batch_id", "code", "status")],
    T.StructField("loaded_at", T.TimestampNTZType()), T.StructField("first_row", T.LongType()),
    T.StructField("last_row", T.LongType()), T.StructField("rows", T.LongType()),
    T.StructField("v", T.StructType([T.StructField(f, T.StringType()) for f in M.FIELDS])),
    T.StructField("epoch", T.LongType())])


def imported_codes(rows: DataFrame) -> DataFrame:
    """Per batch and code: the first and last row, the last one's record, and the number of different rows.

    Each of these can be kept up to date row by row, and rows that come again change none of them.
    """
    return (M.cleansed_fields(rows).groupBy("kind", "batch_id", "code", "status")
            .agg(F.min("loaded_at").alias("loaded_at"), F.min("src_row").alias("first_row"), F.max("src_row").alias("last_row"),
                 F.max_by(F.struct(*M.FIELDS), "src_row").alias("v"), F.collect_set("src_row").alias("rows"))
            .withColumn("rows", F.size("rows").cast("long")))


def imported_so_far(spark: SparkSession, given: DataFrame, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """The master (with seq_order) and the counts per batch after all micro-batches so far."""
    path = os.path.join(output_dir, "imported")
    key = ["kind", "batch_id", "code", "status"]
    stored = spark.read.schema(IMPORTED_SCHEMA).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], IMPORTED_SCHEMA)
    values = [c for c in IMPORTED_SCHEMA.names if c not in key]
    codes = stored.groupBy(*key).agg(F.max_by(F.struct(*values), "epoch").alias("s")).select(*key, "s.*")
    ok = F.col("status") == "ok"
    batches = codes.groupBy("kind", "batch_id").agg(
        F.min("loaded_at").alias("batch_at"), F.sum(F.when(ok, F.col("rows")).otherwise(0)).alias("ok_rows"),
        F.sum(F.when(~ok, F.col("rows")).otherwise(0)).alias("skipped"))
    app = lambda row: F.struct("batch_at", "batch_id", F.col(row).alias("src_row"))
    final = (codes.filter(ok).join(batches.select("kind", "batch_id", "batch_at"), ["kind", "batch_id"])
             .groupBy("kind", "code").agg(F.max_by("v", app("last_row")).alias("v"), F.min(app("first_row")).alias("first_app")))
    return M.merge_applications(given, final), M.counts_of_batches(given, final, batches)


def import_batch_stream(spark: SparkSession, base: str, output_dir: str | None = None,
                        max_files: int | None = None) -> DataFrame:
    """Customer master kept current as import files are loaded, each batch applied once.

    The rows of a batch may arrive in pieces, in any order and after those of
    later batches. The stream's state holds one entry per batch and code, which
    later rows can only replace or extend, so a micro-batch touches the codes
    it names and no others; it appends their new entries. The master and the
    counts per batch follow from the entries at any time (imported_so_far);
    both are also written after each run. A micro-batch takes all files that
    have arrived, or max_files of them.
    """
    out = output_dir or work_path(spark, "import_batch_stream")
    given = M.with_kind(read_table(spark, base, "customer_master"), "customer")

    def handle(changed: DataFrame, epoch: int) -> None:
        changed.withColumn("epoch", F.lit(epoch).cast("long")).write.mode("append").parquet(os.path.join(out, "imported"))

    rows = M.with_kind(stream_table(spark, base, "customer_imports", max_files), "customer")
    run_stream(spark, imported_codes(rows), handle, os.path.join(out, "_checkpoint"), "update")
    master, counts = imported_so_far(spark, given, out)
    run = os.path.join(out, f"run-{new_run_id()}")
    counts.write.parquet(f"{run}/import_counts")
    master.select("code", *M.FIELDS, "seq_order").write.parquet(f"{run}/master")
    return spark.read.parquet(f"{run}/master")
