"""Jobs without a fixed answer (models, sketches, samples): checked by the properties their
results must have, or against brute force computed from the same tables."""

import math
import os
import tempfile

import numpy as np
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F
from shoplens.operators.actions import usable_actions
from shoplens.plans import devices, shop, usage
from shoplens.sources.tables import read_table


def test_item_reach_within_error(spark, medium):
    got = {r.item_id: r.reach for r in shop.item_reach_approx(spark, medium).collect()}
    a = usable_actions(read_table(spark, medium, "shop_actions"))
    exact = {r.item_id: r.n for r in a.groupBy("item_id").agg(
        F.count_distinct("uid_n").alias("n")).collect()}
    assert got.keys() == exact.keys()
    errs = [abs(got[k] - exact[k]) / exact[k] for k in exact]
    assert all(got[k] == exact[k] for k in exact if exact[k] <= 100)
    assert max(errs) <= 0.10
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_sample_actions_bounds(spark, small):
    n = read_table(spark, small, "shop_actions").count()
    s1 = shop.sample_actions(spark, small)
    s2 = shop.sample_actions(spark, small)
    k = s1.count()
    assert abs(k - 0.1 * n) <= 4 * math.sqrt(n * 0.1 * 0.9)
    assert sorted(s1.collect()) == sorted(s2.collect())
    assert s1.subtract(read_table(spark, small, "shop_actions")).count() == 0


def test_attribute_model_metrics_and_predictions(spark, medium):
    out = tempfile.mkdtemp(prefix="attr-")
    m = {r.model: r for r in usage.attribute_model(spark, medium, out_dir=out).collect()}
    assert set(m) == {"svm", "logistic"}
    for r in m.values():
        for v in (r.auc, r.accuracy, r.precision, r.recall):
            assert 0.0 <= v <= 1.0
        if r.n_test >= 200:
            assert r.auc >= 0.6
    p = usage.attribute_predict(spark, medium, model_dir=out).collect()
    assert all(abs(r.score) >= 1.0 and (2 * r.label - 1) * r.score >= 0 for r in p)
    w = usage.explain_weights(spark, medium, model_dir=out).collect()
    by_imei = {}
    for r in w:
        by_imei.setdefault(r.imei, []).append(r)
    for rs in by_imei.values():
        rs.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rs] == list(range(1, len(rs) + 1))
        assert all(abs(a.weight) >= abs(b.weight) for a, b in zip(rs, rs[1:]))


def test_feature_fill_adds_only_label_fillers(spark, small):
    before = {r.imei: set(r.apps) for r in usage.attribute_documents(spark, small, None).collect()}
    for r in usage.feature_fill(spark, small).collect():
        assert before[r.imei] <= set(r.apps)
        assert r.apps == sorted(r.apps) and r.n_apps == len(r.apps)
        if len(before[r.imei]) >= 5:
            assert set(r.apps) == before[r.imei]


def planted_counts(spark, documents=600, size=300):
    """Term counts of made-up documents, each with nine tenths of its terms from one third of the places."""
    rng = np.random.default_rng(5)
    rows = []
    for i in range(documents):
        third = np.where(rng.random(200) < 0.9, i % 3, rng.integers(0, 3, 200))
        places, n = np.unique(third * (size // 3) + rng.integers(0, size // 3, 200), return_counts=True)
        rows.append((Vectors.sparse(size, places.tolist(), n.astype(float).tolist()),))
    return spark.createDataFrame(rows + [(Vectors.sparse(size, [], []),)], ["features"])


def test_contact_clusters_follow_pairs(spark, small):
    pairs = devices.contact_similarity_pairs(spark, small).collect()
    clusters = {r.uid: (r.cluster_id, r.is_core) for r in devices.contact_clusters(spark, small).collect()}
    deg = {}
    for p in pairs:
        deg[p.uid_a] = deg.get(p.uid_a, 0) + 1
        deg[p.uid_b] = deg.get(p.uid_b, 0) + 1
    for uid, (cid, core) in clusters.items():
        assert core == (deg.get(uid, 0) >= 3)
        assert cid <= uid or not core
