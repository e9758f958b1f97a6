"""Customer resolution: alias lookup built from the customer master.

Each customer record offers up to three aliases (name, short name, parent
company name). The lookup keeps one row per distinct alias text, naming the
record with the least seq, so resolving a ledger is a single equi-join and
cannot multiply debit lines. Aliases are exact text: case, width and white
space all matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vatbook.config import ALIAS_ROLES, K
from vatbook.functions.text import folded_name


def role_names() -> Column:
    return F.array(*[F.lit(r) for r in ALIAS_ROLES])


def role_name(index: Column) -> Column:
    return F.element_at(role_names(), (index + 1).cast("int"))


def roles_from_mask(mask: Column) -> Column:
    return F.filter(role_names(), lambda r, i: F.pow(F.lit(2), i).cast("int").bitwiseAND(mask) != 0)


def alias_offers(master: DataFrame) -> DataFrame:
    """One row per (alias, record): the record's least role for that text and a role mask."""
    offers = F.array(*[F.struct(F.col(c).alias("alias"), F.lit(i).alias("role"))
                       for i, c in enumerate(ALIAS_ROLES)])
    exploded = (master.select("code", "seq", F.explode(offers).alias("o"))
                .select(F.col("o.alias").alias("alias"), "code", "seq", F.col("o.role").alias("role"))
                .filter(F.col("alias").isNotNull() & (F.col("alias") != "")))
    return (exploded.groupBy("alias", "code", "seq")
            .agg(F.min("role").alias("role"),
                 F.bit_or(F.expr("shiftleft(1, role)")).alias("mask")))


def customer_aliases(master: DataFrame) -> DataFrame:
    """Alias text → code of the least-seq record offering it, candidate count and roles.

    The extra column via is the winning record's first role for the alias.
    """
    best = F.min(F.struct("seq", "role", "code"))
    return (alias_offers(master).groupBy("alias")
            .agg(best.alias("w"), F.count("*").alias("candidates"), F.bit_or("mask").alias("mask"))
            .select("alias", F.col("w.code").alias("code"), "candidates",
                    roles_from_mask(F.col("mask")).alias("roles"),
                    role_name(F.col("w.role")).alias("via")))


def resolve(receivable: DataFrame, aliases: DataFrame) -> DataFrame:
    """Receivables rows with customer_code, matched, candidates and via (exact alias match)."""
    lookup = aliases.select(F.col("alias").alias("_name"), F.col("code").alias("customer_code"),
                            F.col("candidates").alias("_candidates"), F.col("via"))
    # Rows without a name match nothing; a key for each period spreads them over all tasks.
    name = F.coalesce("party_name", F.concat_ws("\0", F.lit(""), *K))
    return (receivable.withColumn("_name", name).join(lookup, "_name", "left").drop("_name")
            .withColumn("matched", F.col("customer_code").isNotNull())
            .withColumn("candidates", F.coalesce(F.col("_candidates"), F.lit(0)).cast("long"))
            .drop("_candidates"))


def alias_intervals(versions: DataFrame, places: DataFrame) -> DataFrame:
    """When each alias text belonged to which customer: alias, code, place, valid_from, valid_to.

    `versions` are the customer versions with their validity; `places` orders
    the customers, of whom the first one with an alias gets it. An interval
    ends when the customer drops the alias, not at every new version. Left out
    are intervals that never count, because a customer placed before holds the
    alias from no later on and to this day. So an alias that very many branches
    share keeps few rows.
    """
    aliases = F.explode(F.array_distinct(F.array(*ALIAS_ROLES)))
    offers = versions.select("code", "valid_from", "valid_to", aliases.alias("alias")).filter(F.col("alias") != "")
    order = Window.partitionBy("alias", "code").orderBy(F.col("valid_from").asc_nulls_first())
    starts = F.when(F.lag("valid_to").over(order).eqNullSafe(F.col("valid_from")) & F.col("valid_from").isNotNull(), 0).otherwise(1)
    held = (offers.withColumn("_starts", starts).withColumn("_n", F.sum("_starts").over(order))
            .groupBy("alias", "code", "_n")
            .agg(F.min_by("valid_from", F.struct(F.col("valid_from").isNotNull(), "valid_from")).alias("valid_from"),
                 F.max_by("valid_to", F.struct(F.col("valid_to").isNull(), "valid_to")).alias("valid_to"))
            .drop("_n").join(places, "code"))
    since = F.struct(F.col("valid_from").isNotNull().alias("later"), "valid_from", "place")
    holder = (held.filter(F.col("valid_to").isNull()).groupBy("alias").agg(F.min(since).alias("_h")))
    never = (F.col("_h.place") < F.col("place")) & (~F.col("_h.later") | (F.col("_h.valid_from") <= F.col("valid_from")))
    return (held.join(holder, "alias", "left").filter(~F.coalesce(never, F.lit(False)))
            .select("alias", "code", "place", "valid_from", "valid_to"))


def resolve_as_of(lines: DataFrame, intervals: DataFrame, at: str) -> DataFrame:
    """The lines with customer_code: who held the party name as an alias at the time in column `at`.

    A null time means now. The lines must be distinct; they are resolved in one
    join, however many different times they name.
    """
    i = intervals.select(F.col("alias").alias("_alias"), F.col("code").alias("_code"), F.col("place").alias("_place"),
                         F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to"))
    then = F.col(at)
    holds = (F.when(then.isNull(), F.col("_to").isNull())
             .otherwise((F.col("_from").isNull() | (F.col("_from") <= then)) & (F.col("_to").isNull() | (F.col("_to") > then))))
    return (lines.join(i, (F.col("party_name") == F.col("_alias")) & holds, "left")
            .groupBy(*lines.columns).agg(F.min_by("_code", "_place").alias("customer_code")))


def resolve_suppliers(payable: DataFrame, master: DataFrame) -> DataFrame:
    """Payables rows with the code of the least-seq supplier of exactly that name or short name,
    matched, and the number of such suppliers."""
    names = F.explode(F.array_distinct(F.array("name", "short_name")))
    lookup = (master.select("code", "seq", names.alias("party_name")).filter(F.col("party_name") != "")
              .groupBy("party_name").agg(F.min_by("code", "seq").alias("supplier_code"), F.count("*").alias("_n")))
    return (payable.join(lookup, "party_name", "left")
            .withColumn("matched", F.col("supplier_code").isNotNull())
            .withColumn("candidates", F.coalesce("_n", F.lit(0))).drop("_n"))


def unmatched_customers(resolved: DataFrame) -> DataFrame:
    """Receivable counterparties that resolve to no customer, ranked within the period."""
    w = Window.partitionBy(*K).orderBy(F.desc("gross"), F.asc("party_name"))
    return (resolved.filter(~F.col("matched"))
            .select(*K, "party_name", "gross", "net", "tax")
            .withColumn("rank", F.row_number().over(w)))


def alias_conflicts(master: DataFrame) -> DataFrame:
    """Every (alias, record) of aliases that more than one record offers.

    Group statistics are a partial aggregate joined back, so an alias shared
    by a large share of all records is not gathered into one task.
    """
    offers = alias_offers(master)
    per_alias = (offers.groupBy("alias").agg(F.count("*").alias("_n"), F.min("seq").alias("_least"))
                 .filter(F.col("_n") > 1))
    return (offers.join(per_alias, "alias")
            .select("alias", "code", role_name(F.col("role")).alias("role"), "seq",
                    (F.col("seq") == F.col("_least")).alias("chosen")))


def folded_aliases(master: DataFrame) -> DataFrame:
    """Aliases keyed by their folded form (NFKC, white space removed)."""
    offers = F.array(*[F.col(c) for c in ALIAS_ROLES])
    return (master.select("code", "seq", F.explode(offers).alias("alias"))
            .filter(F.col("alias").isNotNull() & (F.col("alias") != ""))
            .select(folded_name(F.col("alias")).alias("norm_name"), "code", "seq")
            .dropDuplicates(["norm_name", "code"]))


def name_suggestions(unmatched_names: DataFrame, master: DataFrame) -> DataFrame:
    """For distinct unmatched names, the least-seq record whose folded alias equals the folded name."""
    names = unmatched_names.select("party_name").distinct().withColumn(
        "norm_name", folded_name(F.col("party_name")))
    cands = (folded_aliases(master).groupBy("norm_name")
             .agg(F.min(F.struct("seq", "code")).alias("w"), F.count("*").alias("candidates")))
    return (names.join(cands, "norm_name")
            .select("party_name", "norm_name", F.col("w.code").alias("suggested_code"), "candidates"))
