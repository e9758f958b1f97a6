"""Customer and supplier master data: cleansing, set-based upserts and history.

Uploaded master files apply in load order, each batch once; within a file the
last row per code wins. Instead of replaying statements row by row, the final
record of each code is the one with the greatest application key
(batch time, batch id, source row), and a code's position is its master seq
or, for new codes, its first application. Hand edits apply untrimmed, in
saved_at order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vatbook.functions.text import folded_name, strip_unicode
from vatbook.operators.graphs import connected_components
from vatbook.operators.ranking import rank_within
from vatbook.session import shared_dir

FIELDS = ("name", "short_name", "parent_name")


def with_kind(df: DataFrame, kind: str) -> DataFrame:
    """Tag rows with kind; suppliers get a null parent_name column."""
    if "parent_name" not in df.columns:
        df = df.withColumn("parent_name", F.lit(None).cast("string"))
    return df.withColumn("kind", F.lit(kind))


def masters_union(customers: DataFrame, suppliers: DataFrame) -> DataFrame:
    cols = ["kind", "code", "name", "short_name", "parent_name", "seq"]
    return with_kind(customers, "customer").select(*cols).unionByName(
        with_kind(suppliers, "supplier").select(*cols))


def cleanse(imports: DataFrame) -> DataFrame:
    """One row per (kind, batch_id, src_row): stripped fields, blanked optionals, status.

    Needs kind, batch_id, src_row, loaded_at, code, name, short_name, parent_name.
    Skipped rows keep their stripped fields, null where the source was null.
    """
    return cleansed_fields(imports.dropDuplicates(["kind", "batch_id", "src_row"]))


def cleansed_fields(rows: DataFrame) -> DataFrame:
    """cleanse without dropping repeated rows."""
    stripped = rows.select("kind", "batch_id", "src_row", "loaded_at",
                           *[strip_unicode(F.col(c)).alias(c) for c in ("code", "name", "short_name", "parent_name")])
    bad_code = F.col("code").isNull() | (F.col("code") == "")
    bad_name = F.col("name").isNull() | (F.col("name") == "")
    status = (F.when(bad_code, F.lit("skipped_code")).when(bad_name, F.lit("skipped_name"))
              .otherwise(F.lit("ok")))
    is_supplier = F.col("kind") == "supplier"
    ok = status == "ok"
    return stripped.select(
        "kind", "batch_id", "src_row", "loaded_at", "code", "name",
        F.when(ok, F.coalesce("short_name", F.lit(""))).otherwise(F.col("short_name")).alias("short_name"),
        F.when(is_supplier, F.lit(None).cast("string"))
        .when(ok, F.coalesce("parent_name", F.lit(""))).otherwise(F.col("parent_name")).alias("parent_name"),
        status.alias("status"))


def batch_times(imports: DataFrame) -> DataFrame:
    """When each batch applies: its first load (a batch loaded twice applies once)."""
    return imports.groupBy("kind", "batch_id").agg(F.min("loaded_at").alias("batch_at"))


def applied_rows(cleansed: DataFrame, batches: DataFrame) -> DataFrame:
    """ok rows with their application key (batch time, batch id, source row)."""
    ok = cleansed.filter(F.col("status") == "ok").drop("loaded_at")
    return ok.join(batches, ["kind", "batch_id"]).withColumn(
        "app", F.struct("batch_at", "batch_id", "src_row"))


def applications(applied: DataFrame) -> DataFrame:
    """Per code its newest record (v) and when it was applied first."""
    return applied.groupBy("kind", "code").agg(F.max_by(F.struct(*FIELDS), F.col("app")).alias("v"),
                                               F.min("app").alias("first_app"))


def upsert(master: DataFrame, applied: DataFrame) -> DataFrame:
    """Master after applying every ok row; existing codes keep their place, new ones follow
    in order of first application. Adds seq_order (1 = first) per kind."""
    return merge_applications(master, applications(applied))


def merge_applications(master: DataFrame, final: DataFrame) -> DataFrame:
    """upsert from one row per code, as applications gives it."""
    merged = master.join(final, ["kind", "code"], "full_outer")
    is_new = F.col("seq").isNull()
    out = merged.select(
        "kind", "code",
        *[F.when(F.col("v").isNotNull(), F.col(f"v.{f}")).otherwise(F.col(f)).alias(f) for f in FIELDS],
        F.struct(is_new.cast("int").alias("new"), F.col("seq"), F.col("first_app.batch_at").alias("t"),
                 F.col("first_app.batch_id").alias("b"), F.col("first_app.src_row").alias("r")).alias("pos"),
        F.col("v").isNotNull().alias("touched"))
    return rank_within(out, "kind", ["pos"], "seq_order")


def import_counts(master: DataFrame, cleansed: DataFrame, batches: DataFrame) -> DataFrame:
    """Per batch: codes imported as new, rows updating existing records, rows skipped."""
    per_batch = (cleansed.groupBy("kind", "batch_id")
                 .agg(F.count_if(F.col("status") == "ok").alias("ok_rows"),
                      F.count_if(F.col("status") != "ok").alias("skipped")))
    return counts_of_batches(master, applications(applied_rows(cleansed, batches)),
                             per_batch.join(batches, ["kind", "batch_id"]))


def counts_of_batches(master: DataFrame, final: DataFrame, batches: DataFrame) -> DataFrame:
    """import_counts from one row per code (applications) and the number of rows per batch."""
    imported = (final.join(master.select("kind", "code"), ["kind", "code"], "left_anti")
                .groupBy("kind", F.col("first_app.batch_id").alias("batch_id")).agg(F.count("*").alias("imported")))
    return (batches.join(imported, ["kind", "batch_id"], "left")
            .select("kind", "batch_id", F.col("batch_at").alias("loaded_at"),
                    F.coalesce("imported", F.lit(0)).cast("long").alias("imported"),
                    (F.col("ok_rows") - F.coalesce("imported", F.lit(0))).cast("long").alias("updated"),
                    F.col("skipped").cast("long").alias("skipped")))


def batch_changes(master: DataFrame, applied: DataFrame) -> DataFrame:
    """Per (kind, batch, code): the record before and after the batch, action and changed fields."""
    after = (applied.groupBy("kind", "batch_id", "batch_at", "code")
             .agg(F.max_by(F.struct(*FIELDS), F.col("src_row")).alias("after")))
    order = Window.partitionBy("kind", "code").orderBy("batch_at", "batch_id")
    stored = master.select("kind", "code", F.struct(*FIELDS).alias("stored"))
    df = (after.withColumn("_prev", F.lag("after").over(order))
          .join(stored, ["kind", "code"], "left")
          .withColumn("before", F.coalesce(F.col("_prev"), F.col("stored"))))
    inserted = F.col("before").isNull()
    changed = F.filter(F.array(*[F.when(inserted | ~F.col(f"before.{f}").eqNullSafe(F.col(f"after.{f}")),
                                        F.lit(f)) for f in FIELDS]), lambda x: x.isNotNull())
    return df.select(
        "kind", "batch_id", "code",
        F.when(inserted, F.lit("inserted")).otherwise(F.lit("updated")).alias("action"),
        *[c for f in FIELDS for c in (F.col(f"before.{f}").alias(f"before_{f}"),
                                      F.col(f"after.{f}").alias(f"after_{f}"))],
        changed.alias("changed"), "batch_at")


def edit_values(edits: DataFrame) -> DataFrame:
    """Hand edits as they apply: untrimmed; null short or parent name becomes ''; suppliers
    carry no parent name."""
    is_supplier = F.col("kind") == "supplier"
    return edits.select(
        "edit_id", "kind", "code", "name", F.coalesce("short_name", F.lit("")).alias("short_name"),
        F.when(is_supplier, F.lit(None).cast("string"))
        .otherwise(F.coalesce("parent_name", F.lit(""))).alias("parent_name"),
        "saved_at", "received_at")


def record_saves(master: DataFrame, edits: DataFrame) -> DataFrame:
    """Per edit: 'added' when no record with that exact code existed when it applied."""
    e = edit_values(edits)
    order = Window.partitionBy("kind", "code").orderBy("saved_at", "edit_id")
    known = master.select("kind", "code", F.lit(True).alias("_known"))
    return (e.withColumn("_n", F.row_number().over(order))
            .join(known, ["kind", "code"], "left")
            .withColumn("action", F.when((F.col("_n") == 1) & F.col("_known").isNull(), F.lit("added"))
                        .otherwise(F.lit("updated")))
            .drop("_n", "_known"))


def apply_edits(master: DataFrame, edits: DataFrame) -> DataFrame:
    """Masters after every edit (last by saved_at, then edit_id, wins), with seq_order and
    last_edit_id; added records follow existing ones in application order."""
    e = edit_values(edits)
    last = (e.groupBy("kind", "code")
            .agg(F.max_by(F.struct(*FIELDS, "edit_id"), F.struct("saved_at", "edit_id")).alias("v"),
                 F.min(F.struct("saved_at", "edit_id")).alias("first")))
    merged = master.join(last, ["kind", "code"], "full_outer")
    out = merged.select(
        "kind", "code",
        *[F.when(F.col("v").isNotNull(), F.col(f"v.{f}")).otherwise(F.col(f)).alias(f) for f in FIELDS],
        F.col("v.edit_id").alias("last_edit_id"),
        F.struct(F.col("seq").isNull().cast("int").alias("new"), "seq",
                 F.col("first.saved_at").alias("t"), F.col("first.edit_id").alias("e")).alias("pos"))
    return rank_within(out, "kind", ["pos"], "seq_order")


def history(master: DataFrame, changes: DataFrame, edits: DataFrame) -> DataFrame:
    """Every version of each customer record with its validity interval.

    Events: the stored record (valid from the beginning), each import batch's
    result for the code at the batch time, and each edit at its saved_at. At
    equal times batches come before edits, then by batch_id or edit_id; the
    last of them counts. An event that changes no field starts no version.
    """
    base = master.select("code", *FIELDS, F.lit(None).cast("timestamp_ntz").alias("t"),
                         F.lit(0).alias("o"), F.lit("").alias("b"), F.lit(0).cast("long").alias("e"),
                         F.lit("master").alias("source"))
    imports = changes.select("code", *[F.col(f"after_{f}").alias(f) for f in FIELDS],
                             F.col("batch_at").alias("t"), F.lit(1).alias("o"), F.col("batch_id").alias("b"),
                             F.lit(0).cast("long").alias("e"), F.lit("import").alias("source"))
    saved = edit_values(edits).select("code", *FIELDS, F.col("saved_at").alias("t"), F.lit(2).alias("o"),
                                      F.lit("").alias("b"), F.col("edit_id").alias("e"),
                                      F.lit("edit").alias("source"))
    events = base.unionByName(imports).unionByName(saved)
    order = Window.partitionBy("code").orderBy(F.col("t").asc_nulls_first(), "o", "b", "e")
    values = F.struct(*FIELDS)
    settled = events.withColumn("_next", F.lead("t").over(order)).filter(~F.col("_next").eqNullSafe(F.col("t")) | F.col("_next").isNull())
    versions = settled.withColumn("_prev", F.lag(values).over(order)).filter(
        F.col("_prev").isNull() | ~F.col("_prev").eqNullSafe(values))
    return (versions.withColumn("valid_to", F.lead("t").over(order))
            .select("code", *FIELDS, F.col("t").alias("valid_from"), "valid_to",
                    F.col("valid_to").isNull().alias("is_current"), "source"))


def creation_order(master: DataFrame, applied: DataFrame, edits: DataFrame) -> DataFrame:
    """Each code with its place among all customers: the given ones by seq, then those that
    import rows or edits created, in order of creation."""
    at = lambda t, order, batch, row: F.struct(t.alias("t"), F.lit(order).alias("o"), batch.alias("b"), row.alias("e"))
    created = (applied.select("code", at(F.col("batch_at"), 1, F.col("batch_id"), F.col("src_row")).alias("c"))
               .unionByName(edits.select("code", at(F.col("saved_at"), 2, F.lit(""), F.col("edit_id")).alias("c")))
               .groupBy("code").agg(F.min("c").alias("c")))
    return master.select("code", "seq").join(created, "code", "full_outer").select(
        "code", F.struct(F.col("seq").isNull().alias("new"), "seq", F.when(F.col("seq").isNull(), F.col("c")).alias("c")).alias("place"))


def as_of(versions: DataFrame, at: Column) -> DataFrame:
    """The version of each code in force at a time; codes created later are absent."""
    return versions.filter((F.col("valid_from").isNull() | (F.col("valid_from") <= at))
                           & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def duplicate_names(masters: DataFrame) -> DataFrame:
    """Records whose folded names coincide under different codes, per kind."""
    df = masters.withColumn("norm_name", folded_name(F.col("name")))
    groups = (df.groupBy("kind", "norm_name").agg(F.count("*").alias("group_size"))
              .filter(F.col("group_size") >= 2))
    return df.join(groups, ["kind", "norm_name"]).select("kind", "norm_name", "code", "name", "group_size")


def merged_companies(records: DataFrame) -> DataFrame:
    """Every record with the code and fields of its company's merged record.

    `records` holds code, FIELDS and place (creation_order). Records describe
    one company if their folded names are equal, or their codes without white
    space and leading zeros, or if other records link them. The earliest
    record's code stays, and of each field the earliest value that is not blank.
    """
    spark = records.sparkSession
    shared_dir(spark)
    records = records.select("code", *FIELDS, "place").checkpoint()
    code = F.regexp_replace(F.regexp_replace("code", r"(?U)\s+", ""), "^0+(?=.)", "")
    keys = F.explode(F.array(F.struct(F.lit("name").alias("by"), folded_name(F.col("name")).alias("key")),
                             F.struct(F.lit("code").alias("by"), code.alias("key"))))
    offers = records.select("code", keys.alias("k")).filter(F.col("k.key") != "")
    shared = offers.groupBy("k").agg(F.min("code").alias("least"), F.max("code").alias("most")).filter("least < most")
    links = connected_components(offers.join(shared.select("k", "least"), "k").select("code", "least"))
    grouped = (records.join(links, F.col("code") == F.col("node"), "left")
               .withColumn("company", F.coalesce("component", "code")).drop("node", "component"))
    filled = lambda f: F.col(f).rlike(r"(?U)\S")
    merged = grouped.groupBy("company").agg(
        F.min_by("code", "place").alias("merged_code"),
        *[F.coalesce(F.min_by(F.when(filled(f), F.col(f)), F.when(filled(f), F.col("place"))), F.lit("")).alias(f) for f in FIELDS])
    return grouped.select("code", "company").join(merged, "company").select("code", "merged_code", *FIELDS)


def search(masters: DataFrame, q: str) -> DataFrame:
    """Records whose concatenated cells contain q, ignoring case."""
    text = F.lower(F.concat_ws("", "code", "name", "short_name", "parent_name"))
    return masters.filter(text.contains(F.lower(F.lit(q))))


def positions(masters: DataFrame) -> DataFrame:
    """Rank of each record by code within its kind, codes compared as text."""
    return rank_within(masters, "kind", ["code"], "position")

