"""Explicit schemas of the input tables and their scans.

Every scan names its schema, so codes stay text (leading zeros survive) and
nothing is inferred. Catalyst prunes columns and pushes filters into these
Parquet scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from vatbook.session import table_path

S, I, L, TS, D = T.StringType(), T.IntegerType(), T.LongType(), T.TimestampNTZType(), T.DateType()
ARR = T.ArrayType(T.StringType())


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS = {
    "sheet_rows": _schema(("file_name", S), ("loaded_at", TS), ("book_id", S), ("year", I),
                          ("month", I), ("row_no", I), ("cells", ARR), ("fills", ARR)),
    "workbook_files": _schema(("path", S), ("modification_time", TS), ("length", L),
                              ("content", T.BinaryType())),
    "customer_master": _schema(("code", S), ("name", S), ("short_name", S),
                               ("parent_name", S), ("seq", L)),
    "supplier_master": _schema(("code", S), ("name", S), ("short_name", S), ("seq", L)),
    "customer_imports": _schema(("batch_id", S), ("file_name", S), ("loaded_at", TS),
                                ("src_row", L), ("code", S), ("name", S), ("short_name", S),
                                ("parent_name", S)),
    "supplier_imports": _schema(("batch_id", S), ("file_name", S), ("loaded_at", TS),
                                ("src_row", L), ("code", S), ("name", S), ("short_name", S)),
    "record_edits": _schema(("edit_id", L), ("kind", S), ("code", S), ("name", S),
                            ("short_name", S), ("parent_name", S), ("saved_at", TS),
                            ("received_at", TS)),
    "close_requests": _schema(("request_id", L), ("book_id", S), ("year", I), ("month", I),
                              ("voucher_no", I), ("voucher_date", D), ("profile", S),
                              ("requested_at", TS)),
}


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan one input table of a tables folder with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def stream_table(spark: SparkSession, base: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read one table's files as a stream with its explicit schema.

    The glob form lets the file source watch a single table's files inside a
    folder holding several tables.
    """
    path = table_path(base, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")
