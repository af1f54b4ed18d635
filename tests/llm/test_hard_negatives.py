import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import hard_negatives as module
from shoplens.llm.hard_negatives import embedding_negatives, hard_negatives, hilbert_index
from shoplens.sources.tables import read_table


def plain(rows, is_anchor, positives=5, negatives=10):
    out = []
    for a in (r for r in rows if is_anchor(r[0])):
        scored = sorted(((-int(np.dot(a[2], r[2])), r[0], r[1]) for r in rows if r is not a))
        for p, i, _ in [s for s in scored if s[2] == a[1]][:positives]:
            window = [s for s in scored if s[2] != a[1] and 30 * -p <= 100 * -s[0] <= 90 * -p]
            out += [(a[0], i, k + 1, s[1], -p, -s[0]) for k, s in enumerate(window[:negatives])]
    return sorted(out)


def mined(spark, rows, **options):
    df = spark.createDataFrame(rows, "id bigint, label bigint, vec array<bigint>")
    return hard_negatives(df.repartition(3), F.col("id") % 10 == 0, **options)


@pytest.mark.parametrize("spread,blocks", [(40, 64), (3, 16)])  # the second has many equal scores
def test_negatives_equal_brute_force(spark, monkeypatch, spread, blocks):
    monkeypatch.setattr(module, "BLOCK", blocks)
    monkeypatch.setattr(module, "GROUP", 11)
    rng = np.random.default_rng(spread)
    centres = rng.integers(-spread, spread, (8, 12))
    x = centres[rng.integers(0, 8, 400)] + rng.integers(-spread // 2, spread // 2 + 1, (400, 12))
    rows = [(i, int(rng.integers(0, 3)), v.tolist()) for i, v in enumerate(x)]
    rows += [(1000 + i, 1, x[10].tolist()) for i in range(30)]  # copies of an anchor
    got = sorted(map(tuple, mined(spark, rows).collect()))
    assert got == plain(rows, lambda i: i % 10 == 0)


def test_distant_blocks_are_not_read(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK", 50)
    seen = []
    whole = module.rows_in_windows
    monkeypatch.setattr(module, "rows_in_windows", lambda a, o, blocks, *rest, **more: (
        seen.append(blocks.count()), whole(a, o, blocks, *rest, **more))[1])
    rng = np.random.default_rng(1)
    centres = rng.integers(-300, 300, (16, 8))
    rows = [(i, i // 16 % 4, (centres[i % 16] + rng.integers(0, 9, 8)).tolist()) for i in range(1600)]
    df = spark.createDataFrame(rows, "id bigint, label bigint, vec array<bigint>")
    got = sorted(map(tuple, hard_negatives(df, F.col("id") == 16).collect()))
    assert got == plain(rows, lambda i: i == 16)
    assert max(seen) <= 16  # of 32 blocks


def test_few_rows_and_no_rows(spark):
    assert mined(spark, []).count() == 0
    assert mined(spark, [(0, 1, [5, 5])]).count() == 0
    assert mined(spark, [(1, 1, [5, 5]), (2, 2, [5, 5])]).count() == 0
    rows = [(0, 1, [10, 0]), (0, 1, [10, 0]), (3, 1, [10, 0]), (4, 2, [9, 0]), (5, 2, [3, 1]), (6, 2, [2, 0])]
    got = sorted(map(tuple, mined(spark, rows).collect()))
    assert got == sorted(2 * [(0, p, k + 1, n, 100, s) for p in (0, 3) for k, (n, s) in enumerate([(4, 90), (5, 30)])])


def test_curve_visits_neighbours_one_by_one():
    for dims, bits in ((2, 4), (3, 3), (4, 2)):
        cells = np.array(list(itertools.product(range(1 << bits), repeat=dims)))
        index = hilbert_index(cells, bits)
        assert sorted(index) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(1) == 1).all()


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_embeddings_equal_brute_force(spark, request, folder):
    base = request.getfixturevalue(folder)
    rows = []
    for r in read_table(spark, base, "embeddings").collect():
        v = r.embedding
        if r.label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v):
            label = (r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label
            rows.append((r.vec_id, label, np.floor(256 * np.array(v, float)).astype(int)))
    assert sorted(map(tuple, embedding_negatives(spark, base).collect())) == plain(rows, lambda i: i % 100 == 0)
