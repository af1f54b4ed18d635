"""Operators checked against brute-force versions on small made-up inputs."""

import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from shoplens.operators import cells
from shoplens.operators.components import connected_components, dbscan
from shoplens.operators.relational import dense_index, row_positions, top_k_per_key


def brute_pairs(sets, eps):
    out = set()
    for a, b in itertools.combinations(sorted(sets), 2):
        A, B = set(sets[a]), set(sets[b])
        i = len(A & B)
        d = 1 - i / len(A | B)
        if d <= eps + 1e-12:
            out.add((a, b, i, round(d, 9)))
    return out


def make_sets(seed=3, n=120):
    rnd = random.Random(seed)
    sets = {}
    ring = [f"r{i}" for i in range(30)]
    for i in range(n):
        if i % 4 == 0:  # ring members share most contacts
            s = set(rnd.sample(ring, 20))
        else:
            s = set(rnd.sample(range(400), rnd.randint(1, 25)))
            s = {f"p{x}" for x in s}
        if i % 3 == 0:
            s.add("hot")  # one element in a third of all sets
        sets[f"u{i:03d}"] = sorted(s)
    return sets


def union_find(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_connected_components_long_chain_and_random(spark):
    rnd = random.Random(5)
    chain = [(f"c{i:04d}", f"c{i + 1:04d}") for i in range(300)]
    rand = [(f"n{rnd.randint(0, 150):03d}", f"n{rnd.randint(0, 150):03d}") for _ in range(120)]
    edges = [e for e in chain + rand if e[0] != e[1]]
    nodes = {x for e in edges for x in e}
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == union_find(edges, nodes)


def brute_dbscan(points, pairs, min_pts):
    nb = {p: set() for p in points}
    for a, b in pairs:
        nb[a].add(b)
        nb[b].add(a)
    core = {p for p in points if len(nb[p]) >= min_pts}
    comp = union_find([(a, b) for a, b in pairs if a in core and b in core], core)
    out = {p: (comp[p], True) for p in core}
    for p in points:
        if p not in core:
            labels = [comp[q] for q in nb[p] if q in core]
            if labels:
                out[p] = (min(labels), False)
    return out


def test_dbscan_matches_brute_force(spark):
    rnd = random.Random(11)
    points = [f"d{i:03d}" for i in range(80)]
    pairs = {tuple(sorted(rnd.sample(points, 2))) for _ in range(160)}
    df = spark.createDataFrame(sorted(pairs), "id_a string, id_b string")
    got = {r.id: (r.cluster_id, r.is_core) for r in dbscan(df, 3).collect()}
    assert got == brute_dbscan(points, pairs, 3)


def test_dense_index_and_row_positions(spark):
    values = [f"v{random.Random(2).randint(0, 50) + i % 37:03d}" for i in range(200)]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = {r.v: r["index"] for r in dense_index(df, "v").collect()}
    assert got == {v: i for i, v in enumerate(sorted(set(values)))}
    rows = spark.createDataFrame([(i % 7, i) for i in range(100)], "k int, id int")
    pos = {r.id: r.pos for r in row_positions(rows, [F.desc("k"), "id"]).collect()}
    want = sorted(range(100), key=lambda i: (-(i % 7), i))
    assert pos == {i: p for p, i in enumerate(want)}


def test_top_k_per_key(spark):
    rows = [(k, i, (i * 37) % 11) for k in range(3) for i in range(20)]
    df = spark.createDataFrame(rows, "k int, i int, s int")
    got = top_k_per_key(df, "k", [F.desc("s"), F.asc("i")], 4).collect()
    for k in range(3):
        want = sorted([r for r in rows if r[0] == k], key=lambda r: (-r[2], r[1]))[:4]
        have = sorted([g for g in got if g.k == k], key=lambda g: g["rank"])
        assert [(g.i, g["rank"]) for g in have] == [(w[1], n + 1) for n, w in enumerate(want)]


def test_cells_upsert_scan_delete(spark):
    # made-up cell writes: two versions of one cell, equal versions with different values
    writes = spark.createDataFrame([
        ("r1", "cf", "a", "2026-03-01 00:00:00", "1"), ("r1", "cf", "a", "2026-03-02 00:00:00", "2"),
        ("r1", "cm", "bad_rate", "2026-03-01 00:00:00", "0.5"), ("r2", "cf", "a", "2026-03-01 00:00:00", "x"),
        ("r2", "cf", "a", "2026-03-01 00:00:00", "y"), ("r2", "cf", "attr9", "2026-03-01 00:00:00", "8"),
        ("r3", "cm", "has_bad", "2026-03-05 00:00:00", "8")],
        "rowkey string, family string, qualifier string, version string, value string"
    ).withColumn("version", F.col("version").cast("timestamp"))
    cur = cells.upsert_cells(None, writes)
    state = {(r.rowkey, r.family, r.qualifier): r.value for r in cur.collect()}
    assert state[("r1", "cf", "a")] == "2" and state[("r2", "cf", "a")] == "y"
    again = cells.upsert_cells(cur, writes)
    assert sorted(again.collect()) == sorted(cur.collect())
    rows = {r.rowkey: r.cells for r in cells.cells_to_rows(writes).collect()}
    assert rows["r1"] == {"cf:a": "2", "cm:bad_rate": "0.5"}
    hits = {(r.rowkey, r.family) for r in cells.scan_value_eq(writes, "cf", "attr9", "8").collect()}
    assert hits == {("r2", "cf")}
    picked = {(r.rowkey, r.qualifier) for r in cells.scan(writes, columns=" cf:attr*, cm:bad_*").collect()}
    assert picked == {("r2", "attr9"), ("r1", "bad_rate")}
    whole = {(r.rowkey, r.qualifier) for r in cells.scan(writes, columns="cm:, cm:has*").collect()}
    assert whole == {("r1", "bad_rate"), ("r3", "has_bad")}
    requests = spark.createDataFrame([("r1",), ("r1",), ("r9",)], "rowkey string")
    assert cells.multi_get(writes, requests).count() == 4
    deleted = cells.delete_cells(writes, spark.createDataFrame([("r2",)], "rowkey string"),
                                 spark.createDataFrame([("r1", "cf", "a")],
                                                       "rowkey string, family string, qualifier string"))
    assert {(r.rowkey, r.qualifier) for r in deleted.collect()} == {("r1", "bad_rate"), ("r3", "has_bad")}


def test_cell_scan_forms(spark):
    writes = spark.createDataFrame([
        ("k1", "cf", "a", "2026-03-01 00:00:00", "1"), ("k2", "cf", "b", "2026-03-02 00:00:00", "2"),
        ("k3", "cf", "c", "2026-03-01 00:00:00", "3"), ("k4", "cm", "b", "2026-03-01 00:00:00", "4")],
        "rowkey string, family string, qualifier string, version string, value string"
    ).withColumn("version", F.col("version").cast("timestamp"))
    got = {r.rowkey for r in cells.scan(writes, family="cf", qualifiers=("b", "c"), row_after="k1",
                                        row_until="k3").collect()}
    assert got == {"k2", "k3"}
    at = {r.rowkey for r in cells.scan(writes, version_at="2026-03-02 00:00:00").collect()}
    assert at == {"k2"}
    assert cells.get_row(writes, "k4").first().cells == {"cm:b": "4"}
