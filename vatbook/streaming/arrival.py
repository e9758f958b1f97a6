"""Closes and ledgers kept current as inputs arrive.

Each stream reads its source table's files with an explicit schema, keeps a
checkpoint (so a restart neither skips nor repeats input files) and handles
every micro-batch in foreachBatch: the batch's rows are appended to a staged
table, the periods the batch touches are recomputed from everything staged,
and their outputs are appended under a new run id and marked as finished. A
micro-batch takes all files that have arrived, or max_files of them. A
newer upload of a period therefore replaces that period's outputs, and a
replayed batch only writes the same outputs again. Staged rows are
partitioned by (year, month), so the semi-join with the touched periods
prunes the staged folders a batch reads.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vatbook.config import K
from vatbook.operators import invoices, ledgers, sheets
from vatbook.plans import close
from vatbook.plans.outputs import mark_finished, new_run_id, path_exists, read_current, write_output
from vatbook.session import work_path
from vatbook.sources.tables import SCHEMAS, read_table, stream_table
from vatbook.sources.workbooks import DECODED_SCHEMA, decode_workbooks, sheet_rows_of

ARRIVAL_COLUMNS = (*K, "path", "status", "missing_sections", "receivable_count", "payable_count",
                   "unmatched_count", "debit_total", "credit_total")


def run_stream(spark: SparkSession, source: DataFrame, handler, checkpoint: str, mode: str = "append") -> None:
    query = (source.writeStream.outputMode(mode).foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _staged(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _arrival_requests(periods: DataFrame) -> DataFrame:
    """A posting close request with voucher number 1 for each period that arrived."""
    return periods.select(
        F.lit(None).cast("long").alias("request_id"), *K, F.lit(1).alias("voucher_no"),
        F.lit(None).cast("date").alias("voucher_date"), F.lit("posting").alias("profile"),
        F.current_timestamp().cast("timestamp_ntz").alias("requested_at"))


def close_on_arrival(spark: SparkSession, base: str, output_dir: str | None = None,
                     max_files: int | None = None) -> DataFrame:
    """Decode workbooks as they arrive and close every month sheet they hold.

    The newest file per period (greatest modification_time, then path) wins.
    Restarting with the same output_dir resumes from the checkpoint.
    """
    out = output_dir or work_path(spark, "close_on_arrival")
    decoded_path = os.path.join(out, "decoded")
    master = read_table(spark, base, "customer_master")
    staged_schema = T.StructType([*DECODED_SCHEMA.fields, T.StructField("epoch", T.LongType())])

    def handle(batch: DataFrame, epoch: int) -> None:
        decoded = decode_workbooks(batch).withColumn("epoch", F.lit(epoch).cast("long"))
        decoded.write.mode("append").partitionBy("year", "month", "epoch").parquet(decoded_path)
        arrived = (_staged(spark, decoded_path, staged_schema).filter(F.col("epoch") == epoch)
                   .filter(F.col("error").isNull()).select(*K).distinct())
        rows = (sheet_rows_of(_staged(spark, decoded_path, staged_schema).drop("epoch"))
                .join(arrived, list(K), "left_semi"))
        close.run_close(spark, rows, master, _arrival_requests(arrived), out)

    run_stream(spark, stream_table(spark, base, "workbook_files", max_files), handle,
                os.path.join(out, "_checkpoint"))
    rows = sheet_rows_of(_staged(spark, decoded_path, staged_schema).drop("epoch"))
    best = (rows.groupBy(*K).agg(F.max(sheets.upload_order()).alias("u"))
            .select(*K, F.col("u.file_name").alias("path")))
    return close.read_status(spark, out).join(best, list(K), "left").select(*ARRIVAL_COLUMNS)


def streaming_receivables(spark: SparkSession, base: str, output_dir: str | None = None,
                          max_files: int | None = None) -> DataFrame:
    """Receivables kept current as decoded sheets stream in, in any arrival order.

    A newer upload of a period replaces that period's ledger; rows of
    superseded uploads leave no trace and repeated uploads count once.
    """
    out = output_dir or work_path(spark, "streaming_receivables")
    staged_path = os.path.join(out, "staged")
    staged_schema = T.StructType([*SCHEMAS["sheet_rows"].fields, T.StructField("epoch", T.LongType())])

    def handle(batch: DataFrame, epoch: int) -> None:
        batch.withColumn("epoch", F.lit(epoch).cast("long")).write.mode("append").partitionBy(
            "year", "month", "epoch").parquet(staged_path)
        staged = _staged(spark, staged_path, staged_schema)
        touched = staged.filter(F.col("epoch") == epoch).select(*K).distinct()
        rows = staged.drop("epoch").join(touched, list(K), "left_semi")
        layout = sheets.sheet_layout(sheets.effective_rows(rows))
        receivable = ledgers.receivables(invoices.invoice_details(layout))
        run_id = new_run_id()
        write_output(receivable, out, "receivables", run_id, ("party_name",))
        mark_finished(spark, touched, out, "receivables", run_id)

    run_stream(spark, stream_table(spark, base, "sheet_rows", max_files), handle,
                os.path.join(out, "_checkpoint"))
    return read_current(spark, out, "receivables", close.LEDGER_SCHEMA).select(
        *ledgers.LEDGER_COLUMNS)


def upload_arrival_windows(spark: SparkSession, base: str, output_dir: str | None = None,
                           late_days: int = 45, max_files: int | None = None) -> DataFrame:
    """Uploads, rows and books per calendar day (UTC) of loaded_at, late data included.

    Each micro-batch appends one bitmap of row numbers per upload and period,
    so what is kept grows with the uploads, not with their rows. Merging the
    bitmaps counts every row once, also after repeated loads and replays.
    """
    out = output_dir or work_path(spark, "upload_arrival_windows")
    path = os.path.join(out, "uploads")
    upload, period = ["file_name", "loaded_at"], list(K)

    def handle(batch: DataFrame, epoch: int) -> None:
        (batch.groupBy(*upload, *period, F.bitmap_bucket_number("row_no").alias("bucket"))
         .agg(F.bitmap_construct_agg(F.bitmap_bit_position("row_no")).alias("rows"))
         .write.mode("append").parquet(path, compression="zstd"))

    run_stream(spark, stream_table(spark, base, "sheet_rows", max_files), handle,
                os.path.join(out, "_checkpoint"))
    kept = [f for f in SCHEMAS["sheet_rows"].fields if f.name in (*upload, *period)]
    schema = T.StructType([*kept, T.StructField("bucket", T.LongType()), T.StructField("rows", T.BinaryType())])
    uploads = _staged(spark, path, schema).withColumn("w", F.window("loaded_at", "1 day"))
    ended = F.add_months(F.make_date("year", "month", F.lit(1)), 1).cast("timestamp_ntz")
    late = F.col("loaded_at") > ended + F.expr(f"INTERVAL {int(late_days)} DAYS")
    name = F.struct(*upload)
    days = uploads.groupBy("w").agg(F.count_distinct(name).alias("uploads"), F.count_distinct("book_id").alias("books"),
                                    F.count_distinct(F.when(late, name)).alias("late_uploads"))
    rows = (uploads.groupBy("w", *upload, "bucket").agg(F.bitmap_count(F.bitmap_or_agg("rows")).alias("n"))
            .groupBy("w").agg(F.sum("n").alias("rows")))
    return days.join(rows, "w").select(
        F.col("w.start").cast("timestamp_ntz").alias("window_start"), F.col("w.end").cast("timestamp_ntz").alias("window_end"),
        "uploads", "rows", "books", "late_uploads")
