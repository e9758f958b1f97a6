"""Graph work over the customer master: parent chains and alias clusters.

Both are iterative joins whose number of rounds grows with the logarithm of
the longest chain, not with the data: parent chains use pointer doubling,
clusters alternate between a node's larger and smaller neighbours. Neither emits
pairs of records; a shared alias is reduced by a partial aggregate, however
many records offer it. Each round's state is checkpointed to the shared
folder, so lineage stays short and a lost executor recomputes one round.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from vatbook.config import ALIAS_ROLES
from vatbook.session import shared_dir


def _cut(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def parent_links(master: DataFrame) -> DataFrame:
    """Per record: the parent's code (least seq among records named like its parent_name),
    or, when the parent_name names no record, that text as a dangling tail."""
    by_name = master.groupBy("name").agg(F.min(F.struct("seq", "code")).alias("p")).select(
        F.col("name").alias("_pname"), F.col("p.code").alias("parent_code"))
    has_parent = F.col("parent_name").isNotNull() & (F.col("parent_name") != "")
    linked = master.where(has_parent).join(by_name, F.col("parent_name") == F.col("_pname"), "left")
    single = master.where(~has_parent).withColumns({c: F.lit(None).cast("string") for c in ("_pname", "parent_code")})
    return linked.unionByName(single).select(
        "code", "name",
        F.when(has_parent, F.col("parent_code")).alias("parent_code"),
        F.when(has_parent & F.col("parent_code").isNull(), F.col("parent_name")).alias("dangling"))


def ultimate_parents(master: DataFrame) -> DataFrame:
    """Each record's top of the parent chain: ultimate_name, depth and cyclic flag."""
    links = _cut(parent_links(master))
    total = links.count()
    state = links.select(
        "code",
        F.coalesce("parent_code", "code").alias("anc"),
        F.when(F.col("parent_code").isNotNull(), F.lit(1)).otherwise(F.lit(0)).alias("dist"),
        F.col("parent_code").isNull().alias("done"))
    state = _cut(state)
    rounds = max(1, math.ceil(math.log2(max(total, 2)))) + 1
    for _ in range(rounds):
        if state.filter(~F.col("done")).isEmpty():
            break
        hop = state.select(F.col("code").alias("_c"), F.col("anc").alias("_a"),
                           F.col("dist").alias("_d"), F.col("done").alias("_done"))
        moving = (state.filter(~F.col("done")).join(hop, F.col("anc") == F.col("_c"))
                  .select("code", F.col("_a").alias("anc"), (F.col("dist") + F.col("_d")).alias("dist"),
                          F.col("_done").alias("done")))
        state = _cut(state.filter(F.col("done")).unionByName(moving))
    tails = links.select(F.col("code").alias("anc"),
                         F.coalesce("dangling", "name").alias("tail_name"),
                         F.col("dangling").isNotNull().cast("int").alias("extra"))
    return (state.join(tails, "anc", "left")
            .select("code",
                    F.when(F.col("done"), F.col("tail_name")).alias("ultimate_name"),
                    F.when(F.col("done"), F.col("dist") + F.col("extra")).cast("int").alias("depth"),
                    (~F.col("done")).alias("cyclic")))


def alias_edges(master: DataFrame) -> DataFrame:
    """Distinct (alias, code) pairs: every non-empty alias a record offers."""
    offers = F.array(*[F.col(c) for c in ALIAS_ROLES])
    return (master.select("code", F.explode(offers).alias("alias"))
            .filter(F.col("alias").isNotNull() & (F.col("alias") != "")).distinct())


def _star_shaped(edges: DataFrame) -> bool:
    """Whether every larger node u has a single smaller neighbour v, which itself has none."""
    ends = F.array(F.struct(F.col("u").alias("node"), F.lit(1).alias("up")), F.struct(F.col("v").alias("node"), F.lit(0).alias("up")))
    nodes = edges.select(F.explode(ends).alias("end")).groupBy("end.node").agg(F.sum("end.up").alias("ups"), F.min("end.up").alias("least"))
    return nodes.where("ups > 1 or (ups = 1 and least = 0)").count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node of an undirected graph: (node, component), its least node.

    `edges` has two columns of one type. Rounds alternate two steps until
    only stars are left: every node first points its larger neighbours, then its
    smaller ones, to the least node it sees. Their number grows with the
    logarithm of the graph's size, even for long chains.
    """
    a, b = edges.columns
    edges = _cut(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v").distinct())
    least = F.min("v").over(Window.partitionBy("u"))
    while not _star_shaped(edges):
        both = edges.unionAll(edges.select("v", "u")).withColumn("m", F.least(least, "u"))
        large = both.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).withColumn("m", least)
        small = large.select(F.explode(F.array(F.struct("v", "m"), F.struct(F.col("u").alias("v"), "m"))).alias("e"))
        edges = _cut(small.select(F.col("e.v").alias("u"), F.col("e.m").alias("v")).where("u != v").distinct())
    tops = edges.select(F.col("v").alias("u"), "v").distinct()
    return edges.unionAll(tops).toDF("node", "component")


def alias_clusters(master: DataFrame) -> DataFrame:
    """Connected components of records linked by any shared alias text.

    cluster_id is the least code of the component; size its number of records.
    """
    offers = _cut(alias_edges(master))
    least = offers.groupBy("alias").agg(F.min("code").alias("least"), F.max("code").alias("most")).where("least < most")
    components = connected_components(offers.join(least, "alias").select("code", "least"))
    labels = _cut(master.select("code").join(components, F.col("code") == F.col("node"), "left")
                  .select("code", F.coalesce("component", "code").alias("cluster_id")))
    return labels.join(labels.groupBy("cluster_id").agg(F.count("*").alias("size")), "cluster_id").select("code", "cluster_id", "size")
