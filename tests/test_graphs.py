"""Parent chains and alias clusters against brute-force versions (invented records)."""

from __future__ import annotations

from sheet_fixtures import customers
from vatbook.operators import graphs
from vatbook.sources.tables import read_table

MASTER = [
    ("c1", "总部", "", "", 1),
    ("c2", "分部甲", "", "总部", 2),
    ("c3", "分部乙", "乙", "分部甲", 3),
    ("c4", "孤店", "", "不存在的公司", 4),
    ("c5", "环一", "", "环二", 5),
    ("c6", "环二", "", "环一", 6),
    ("c7", "挂环", "乙", "环一", 7),
    ("c8", "自指", "", "自指", 8),
    ("c9", "总部", "重名", None, 9),
]


def brute_parents(rows):
    by_name = {}
    for code, name, _, _, seq in sorted(rows, key=lambda r: r[4]):
        by_name.setdefault(name, code)
    rec = {r[0]: r for r in rows}
    out = {}
    for code in rec:
        seen, cur, depth = {code}, code, 0
        while True:
            parent = rec[cur][3]
            if not parent:
                out[code] = (rec[cur][1], depth, False)
                break
            nxt = by_name.get(parent)
            depth += 1
            if nxt is None:
                out[code] = (parent, depth, False)
                break
            if nxt in seen:
                out[code] = (None, None, True)
                break
            seen.add(nxt)
            cur = nxt
    return out


def brute_clusters(rows):
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    owner = {}
    for code, *aliases, _ in rows:
        for a in aliases:
            if a:
                if a in owner:
                    ra, rb = find(owner[a]), find(code)
                    parent[max(ra, rb)] = min(ra, rb)
                else:
                    owner[a] = code
    groups = {}
    for code in parent:
        groups.setdefault(find(code), []).append(code)
    return {c: (min(g), len(g)) for g in groups.values() for c in g}


def test_ultimate_parents_match_brute_force(spark):
    got = {r.code: (r.ultimate_name, r.depth, r.cyclic)
           for r in graphs.ultimate_parents(customers(spark, MASTER)).collect()}
    assert got == brute_parents(MASTER)


def test_alias_clusters_match_brute_force(spark):
    got = {r.code: (r.cluster_id, r.size) for r in graphs.alias_clusters(customers(spark, MASTER)).collect()}
    assert got == brute_clusters(MASTER)


def test_graphs_on_odd_master(spark, odd_dir):
    master = read_table(spark, odd_dir, "customer_master")
    rows = [tuple(r) for r in master.collect()]
    got = {r.code: (r.ultimate_name, r.depth, r.cyclic) for r in graphs.ultimate_parents(master).collect()}
    assert got == brute_parents(rows)
    clusters = {r.code: (r.cluster_id, r.size) for r in graphs.alias_clusters(master).collect()}
    assert clusters == brute_clusters(rows)


def test_long_chain_is_one_component(spark):
    import random

    from vatbook.session import shared_dir

    shared_dir(spark)
    nodes = list(range(5000))
    random.Random(1).shuffle(nodes)
    found = graphs.connected_components(spark.createDataFrame(list(zip(nodes, nodes[1:])), "a long, b long"))
    assert sorted((r.node, r.component) for r in found.collect()) == [(i, 0) for i in range(5000)]


def test_finished_components_take_no_round(spark, monkeypatch):
    rounds, cut = [], graphs._cut
    monkeypatch.setattr(graphs, "_cut", lambda df: rounds.append(df) or cut(df))
    stars = [(i, i % 3) for i in range(3, 60)]
    found = graphs.connected_components(spark.createDataFrame(stars, "a long, b long"))
    assert sorted((r.node, r.component) for r in found.collect()) == [(i, i % 3) for i in range(60)]
    assert len(rounds) == 1
