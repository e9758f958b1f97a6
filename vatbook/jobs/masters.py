"""Jobs over the customer and supplier masters."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vatbook.books import Books
from vatbook.config import CUSTOMER_HEADERS, SUPPLIER_HEADERS
from vatbook.operators import masters as M
from vatbook.operators import matching
from vatbook.operators.ranking import global_rank
from vatbook.session import work_path
from vatbook.sources.master_files import DECODED_SCHEMA, decode_master_files


def _imports(b: Books, kind: str) -> DataFrame:
    return M.with_kind(b.table(f"{kind}_imports"), kind)


def _master(b: Books, kind: str) -> DataFrame:
    return M.with_kind(b.table(f"{kind}_master"), kind)


def _masters(b: Books) -> DataFrame:
    return M.masters_union(b.table("customer_master"), b.table("supplier_master"))


def import_cleansing(spark: SparkSession, base: str) -> DataFrame:
    """Cleansed rows of every uploaded master file, with skip status."""
    b = Books(spark, base)
    rows = _imports(b, "customer").unionByName(_imports(b, "supplier"))
    return M.cleanse(rows).drop("loaded_at")


def _apply_imports(spark: SparkSession, base: str, kind: str, output_dir: str | None):
    b = Books(spark, base)
    imports = _imports(b, kind)
    cleansed = M.cleanse(imports)
    batches = M.batch_times(imports)
    master = _master(b, kind)
    result = M.upsert(master, M.applied_rows(cleansed, batches))
    out = output_dir or work_path(spark, f"{kind}_import")
    cols = ["code", "name", "short_name"] + (["parent_name"] if kind == "customer" else [])
    snapshot = result.select(*cols, F.col("seq_order").alias("seq"))
    snapshot.write.mode("errorifexists").parquet(os.path.join(out, f"{kind}_master"))
    counts = M.import_counts(master, cleansed, batches)
    counts.write.mode("errorifexists").parquet(os.path.join(out, "import_counts"))
    return spark.read.parquet(os.path.join(out, f"{kind}_master")), cols


def customer_import(spark: SparkSession, base: str, output_dir: str | None = None) -> DataFrame:
    """Customer master after applying all uploaded customer files in load order.

    Writes the new master as a new snapshot (never over its input) and the
    imported and updated counts per batch.
    """
    snap, cols = _apply_imports(spark, base, "customer", output_dir)
    return snap.select(*cols, F.col("seq").alias("seq_order"))


def supplier_import(spark: SparkSession, base: str, output_dir: str | None = None) -> DataFrame:
    """Supplier master after applying all uploaded supplier files in load order."""
    snap, cols = _apply_imports(spark, base, "supplier", output_dir)
    return snap.select(*cols, F.col("seq").alias("seq_order"))


def import_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per uploaded master file: rows imported as new records, updates and skips."""
    b = Books(spark, base)
    out = None
    for kind in ("customer", "supplier"):
        imports = _imports(b, kind)
        counts = M.import_counts(_master(b, kind), M.cleanse(imports), M.batch_times(imports))
        out = counts if out is None else out.unionByName(counts)
    return out


def import_changes(spark: SparkSession, base: str) -> DataFrame:
    """For every code a batch touched: the record before and after and the changed fields."""
    b = Books(spark, base)
    out = None
    for kind in ("customer", "supplier"):
        imports = _imports(b, kind)
        applied = M.applied_rows(M.cleanse(imports), M.batch_times(imports))
        ch = M.batch_changes(_master(b, kind), applied).drop("batch_at")
        out = ch if out is None else out.unionByName(ch)
    return out


def _write_masters(records: DataFrame, output_dir: str) -> None:
    """Write each kind's records as a new master snapshot."""
    for kind, headers in (("customer", CUSTOMER_HEADERS), ("supplier", SUPPLIER_HEADERS)):
        (records.filter(F.col("kind") == kind).select(*headers, F.col("seq_order").alias("seq"))
         .write.mode("errorifexists").parquet(os.path.join(output_dir, f"{kind}_master")))


def record_save(spark: SparkSession, base: str, output_dir: str | None = None) -> DataFrame:
    """Per hand edit: added or updated. Writes new customer and supplier master snapshots."""
    b = Books(spark, base)
    edits = b.table("record_edits")
    masters = _masters(b)
    out = output_dir or work_path(spark, "record_save")
    _write_masters(M.apply_edits(masters, edits), out)
    return M.record_saves(masters, edits).select("edit_id", "kind", "code", "action")


def import_master_files(files: DataFrame, customers: DataFrame, suppliers: DataFrame, output_dir: str) -> DataFrame:
    """Import uploaded master files into both masters; one row per file says what became of it.

    `files` holds kind ('customer' or 'supplier'), batch_id, loaded_at,
    file_name and content. Files that cannot be read or lack the code or name
    column change nothing. The others apply in load order, as table imports do.
    Writes the decoded rows, the new master of each kind and the import counts
    under output_dir.
    """
    spark = files.sparkSession
    decoded_path = os.path.join(output_dir, "decoded")
    decode_master_files(files).write.mode("errorifexists").parquet(decoded_path)
    decoded = spark.read.schema(DECODED_SCHEMA).parquet(decoded_path)
    rows = decoded.filter(F.col("status").isNull())
    masters = M.masters_union(customers, suppliers)
    cleansed, batches = M.cleanse(rows), M.batch_times(rows)
    _write_masters(M.upsert(masters, M.applied_rows(cleansed, batches)), output_dir)
    counts_path = os.path.join(output_dir, "import_counts")
    M.import_counts(masters, cleansed, batches).write.mode("errorifexists").parquet(counts_path)
    counts = spark.read.parquet(counts_path).select("kind", "batch_id", "imported", "updated")
    return (decoded.filter(F.col("status").isNotNull()).join(counts, ["kind", "batch_id"], "left")
            .select("kind", "batch_id", "status", "missing",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("imported", "updated")]))


def master_listing(spark: SparkSession, base: str) -> DataFrame:
    """All customer and supplier records by code ascending, with their position."""
    ranked = M.positions(_masters(Books(spark, base)))
    return ranked.select("kind", "position", "code", "name", "short_name", "parent_name")


def master_export(spark: SparkSession, base: str, output_dir: str | None = None) -> DataFrame:
    """Every record of both masters, ordered by code; writes one CSV per master with its
    Chinese headers."""
    ranked = M.positions(_masters(Books(spark, base)))
    out = output_dir or work_path(spark, "master_export")
    for kind, headers in (("customer", CUSTOMER_HEADERS), ("supplier", SUPPLIER_HEADERS)):
        rows = ranked.filter(F.col("kind") == kind).orderBy("position")
        (rows.select(*[F.col(c).alias(h) for c, h in headers.items()])
         .write.mode("errorifexists").option("header", True).csv(os.path.join(out, kind)))
    return ranked.select("kind", "code", "name", "short_name", "parent_name", "position")


def master_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Master records for every code named in the import files, exactly as typed."""
    b = Books(spark, base)
    wanted = (_imports(b, "customer").select("kind", "code")
              .unionByName(_imports(b, "supplier").select("kind", "code"))
              .filter(F.col("code").isNotNull()).distinct())
    found = _masters(b).select("kind", "code", "name", "short_name", "parent_name",
                               F.lit(True).alias("found"))
    return (wanted.join(found, ["kind", "code"], "left")
            .select("kind", "code", F.coalesce("found", F.lit(False)).alias("found"),
                    "name", "short_name", "parent_name"))


def master_search(spark: SparkSession, base: str, q: str = "分公司") -> DataFrame:
    """Records whose cells contain q, ignoring case, as the master screen filters them."""
    return M.search(_masters(Books(spark, base)), q).select("kind", "code", "name", "short_name",
                                                             "parent_name")


def master_duplicate_names(spark: SparkSession, base: str) -> DataFrame:
    """Records whose names are equal once white space and width are folded, under different codes."""
    return M.duplicate_names(_masters(Books(spark, base)))


def customer_versions(b: Books) -> DataFrame:
    imports = _imports(b, "customer")
    master = _master(b, "customer")
    changes = M.batch_changes(master, M.applied_rows(M.cleanse(imports), M.batch_times(imports)))
    edits = b.table("record_edits").filter(F.col("kind") == "customer")
    return M.history(master.drop("kind"), changes, edits)


def customer_places(b: Books) -> DataFrame:
    """Each customer code's place in order of creation, over the master, import batches and hand edits."""
    imports, edits = _imports(b, "customer"), b.table("record_edits").filter(F.col("kind") == "customer")
    applied = M.applied_rows(M.cleanse(imports), M.batch_times(imports))
    return M.creation_order(b.table("customer_master"), applied, edits)


def customer_alias_intervals(b: Books) -> DataFrame:
    """When each alias text belonged to which customer, over the whole history of the customer master."""
    return matching.alias_intervals(customer_versions(b), customer_places(b))


def master_merge(spark: SparkSession, base: str, output_dir: str | None = None) -> DataFrame:
    """Map every current customer record to the one that its company keeps.

    Writes the merged master, one record per company in order of creation, as a
    new snapshot.
    """
    b = Books(spark, base)
    out = output_dir or work_path(spark, "master_merge")
    places = customer_places(b)
    current = customer_versions(b).filter("is_current").select("code", *M.FIELDS).join(places, "code")
    M.merged_companies(current).write.mode("errorifexists").parquet(os.path.join(out, "merged_codes"))
    merged = spark.read.parquet(os.path.join(out, "merged_codes"))
    companies = merged.filter(F.col("code") == F.col("merged_code")).select("code", *M.FIELDS).join(places, "code")
    (global_rank(companies, ["place"], "seq").select("code", *M.FIELDS, "seq")
     .write.mode("errorifexists").parquet(os.path.join(out, "customer_master")))
    return merged


def customer_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version of each customer record, from the master, import batches and hand edits."""
    return customer_versions(Books(spark, base))


def master_as_of(spark: SparkSession, base: str,
                 at: dt.datetime = dt.datetime(2025, 6, 30, 23, 59, 59)) -> DataFrame:
    """The customer master as it stood at a given time."""
    v = M.as_of(customer_versions(Books(spark, base)), F.lit(at).cast("timestamp_ntz"))
    return v.select("code", "name", "short_name", "parent_name")


# DuckDB SQL restating the query: listing and lookup over the masters and import files.
MASTER_LISTING_SQL = """
WITH m AS (
  SELECT 'customer' AS kind, code, name, short_name, parent_name FROM customer_master
  UNION ALL SELECT 'supplier', code, name, short_name, NULL FROM supplier_master
)
SELECT kind, row_number() OVER (PARTITION BY kind ORDER BY code COLLATE "binary") AS position,
       code, name, short_name, parent_name
FROM m
"""

MASTER_LOOKUP_SQL = """
WITH wanted AS (
  SELECT DISTINCT 'customer' AS kind, code FROM customer_imports WHERE code IS NOT NULL
  UNION SELECT DISTINCT 'supplier', code FROM supplier_imports WHERE code IS NOT NULL
), m AS (
  SELECT 'customer' AS kind, code, name, short_name, parent_name FROM customer_master
  UNION ALL SELECT 'supplier', code, name, short_name, NULL FROM supplier_master
)
SELECT w.kind, w.code, m.code IS NOT NULL AS found, m.name, m.short_name, m.parent_name
FROM wanted w LEFT JOIN m ON m.kind = w.kind AND m.code = w.code
"""

# DuckDB SQL restating cleansing of uploaded master rows. Unicode white space
# is the White_Space property: ASCII space and controls, NEL and category Z.
IMPORT_CLEANSING_SQL = r"""
WITH rows AS (
  SELECT DISTINCT ON (batch_id, src_row) 'customer' AS kind, batch_id, src_row, code, name, short_name, parent_name
  FROM customer_imports
  UNION ALL
  SELECT DISTINCT ON (batch_id, src_row) 'supplier', batch_id, src_row, code, name, short_name, NULL
  FROM supplier_imports
), stripped AS (
  SELECT kind, batch_id, src_row,
         regexp_replace(code, '^[\t\n\v\f\r \x{85}\p{Z}]+|[\t\n\v\f\r \x{85}\p{Z}]+$', '', 'g') AS code,
         regexp_replace(name, '^[\t\n\v\f\r \x{85}\p{Z}]+|[\t\n\v\f\r \x{85}\p{Z}]+$', '', 'g') AS name,
         regexp_replace(short_name, '^[\t\n\v\f\r \x{85}\p{Z}]+|[\t\n\v\f\r \x{85}\p{Z}]+$', '', 'g') AS short_name,
         regexp_replace(parent_name, '^[\t\n\v\f\r \x{85}\p{Z}]+|[\t\n\v\f\r \x{85}\p{Z}]+$', '', 'g') AS parent_name
  FROM rows
), marked AS (
  SELECT *, CASE WHEN code IS NULL OR code = '' THEN 'skipped_code'
                 WHEN name IS NULL OR name = '' THEN 'skipped_name' ELSE 'ok' END AS status
  FROM stripped
)
SELECT kind, batch_id, src_row, code, name,
       CASE WHEN status = 'ok' THEN coalesce(short_name, '') ELSE short_name END AS short_name,
       CASE WHEN kind = 'supplier' THEN NULL
            WHEN status = 'ok' THEN coalesce(parent_name, '') ELSE parent_name END AS parent_name,
       status
FROM marked
"""

MASTER_SEARCH_SQL = """
WITH m AS (
  SELECT 'customer' AS kind, code, name, short_name, parent_name FROM customer_master
  UNION ALL SELECT 'supplier', code, name, short_name, NULL FROM supplier_master
)
SELECT kind, code, name, short_name, parent_name FROM m
WHERE contains(lower(coalesce(code, '') || coalesce(name, '') || coalesce(short_name, '') || coalesce(parent_name, '')),
               lower('分公司'))
"""
