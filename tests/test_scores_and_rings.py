"""Jobs without one right answer: the properties that their rows must have."""

import os

import pandas as pd

from shoplens.plans import devices, usage


def test_usage_type_tree(spark, medium):
    got = usage.usage_type_tree(spark, medium).toPandas()
    train = got[got.split == "train"]
    shares = train.groupby("score").label.mean()
    assert len(shares) <= 32 and (abs(shares - shares.index) < 1e-9).all()
    assert (train.label != train.prediction).sum() <= min((train.label == 0).sum(), (train.label == 1).sum())


def test_rings_of_a_channel_equal_clusters_of_its_devices(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    rings = devices.channel_contact_rings(spark, base).toPandas()
    channels = devices.latest_device_start(spark, base).select("uid", "channel").toPandas().set_index("uid").channel
    pairs = devices.contact_similarity_pairs(spark, base).toPandas()
    near = {}
    for a, b in zip(pairs.uid_a, pairs.uid_b):
        if channels.get(a) and channels.get(a) == channels.get(b):
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    core, want = {u for u, v in near.items() if len(v) >= 3}, {}
    seen = set()
    for start in sorted(core):
        if start in seen:
            continue
        ring, todo = set(), [start]
        while todo:
            u = todo.pop()
            if u not in ring:
                ring.add(u)
                todo += near[u] & core
        seen |= ring
        want[start] = ring
    members = {c: set(r) for c, r in want.items()}
    for u in near.keys() - core:
        homes = [c for c, r in want.items() if near[u] & r]
        if homes:
            members[min(homes)].add(u)
    got = {r.cluster_id: (r.n_core, r.n_devices, list(r.uids)) for r in rings.itertuples()}
    assert got == {c: (len(want[c]), len(m), sorted(m)) for c, m in members.items()} and got


def test_approximate_clusters_miss_little(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    exact = devices.contact_clusters(spark, base).toPandas().set_index("uid")
    found = devices.contact_clusters_approx(spark, base).toPandas()
    assert set(found.uid) <= set(exact.index) and len(found) >= 0.9 * len(exact)
    assert exact.loc[found[found.is_core].uid].is_core.all()
