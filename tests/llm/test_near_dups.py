import numpy as np
import xxhash
from pyspark.sql import functions as F

from shoplens.llm.near_dups import close_fingerprints, fingerprint_links, near_duplicates, one_of_each_group
from tests.llm.samples import ODD_ROWS, SCHEMA, prose


def plain_fingerprint(text, k):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    grams = [b" ".join(low[i:i + k]) for i in range(len(low) - k + 1)] or ([b" ".join(low)] if low else [])
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_equal_brute_force(spark):
    rows = list(ODD_ROWS) + [(i, prose(i, 60)) for i in range(30)]
    rows += [(100 + i, prose(i, 60)) for i in range(0, 30, 3)]  # exact copies
    rows += [(200 + i, prose(1, 600).replace("ko", "KO", i) + f" tail{i}") for i in range(12)]
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA), shingle_words=4, max_bits=4).collect()
    prints = [plain_fingerprint(t, 4) for _, t in rows]
    assert sorted(r.fingerprint for r in got) == sorted(f"{p:016x}" for p in prints)
    group = list(range(len(rows)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 4 and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {}
    for g, (i, _) in zip(group, rows):
        least[g] = min((x for x in (least.get(g), i) if x is not None), default=None)
    want = sorted(((i, least[g]) for g, (i, _) in zip(group, rows)), key=str)
    assert sorted(((r.doc_id, r.component_id) for r in got), key=str) == want


def test_every_close_pair_is_found_once(spark):
    rng = np.random.default_rng(5)
    base = rng.integers(-2 ** 63, 2 ** 63 - 1, 40)
    values = {int(v) for v in base} | {0, -1}
    for v in base[:20]:
        for n in range(1, 7):
            flipped = int(v)
            for b in rng.choice(64, n, replace=False):
                flipped ^= (1 << int(b)) if b < 63 else -(1 << 63)
            values.add(flipped)
    df = spark.createDataFrame([(v,) for v in values], "fp bigint")
    for bits in (1, 4, 7):
        got = sorted(map(tuple, close_fingerprints(df, bits).collect()))
        want = sorted((a, b) for a in values for b in values
                      if a < b and ((a ^ b) & (2 ** 64 - 1)).bit_count() <= bits)
        assert got == want


def test_links_of_a_large_group_connect_it_without_all_its_pairs(spark):
    rng = np.random.default_rng(7)
    flips = [0] + [1 << a | 1 << b for a in range(64) for b in range(a + 1)]  # all within two bits of a centre
    values = [7 ^ f for f in flips] + [2 ** 40 - 1 ^ f for f in flips[::9]] + rng.integers(0, 2 ** 63, 30).tolist()
    values = np.unique(np.array(values, np.uint64))
    near = np.triu(np.bitwise_count(values[:, None] ^ values) <= 4, 1)
    signed = values.view(np.int64).tolist()
    links = fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fp bigint"), 4).collect()
    place = {v: i for i, v in enumerate(signed)}
    found = np.zeros_like(near)
    for a, b in links:
        found[min(place[a], place[b]), max(place[a], place[b])] = True
    assert not (found & ~near).any() and found.sum() < near.sum() / 2
    assert (groups_of(found) == groups_of(near)).all()


def groups_of(linked):
    """The least place that links lead to, for every place."""
    linked = linked | linked.T | np.eye(len(linked), dtype=bool)
    least, before = np.arange(len(linked)), None
    while before is None or (least != before).any():
        before, least = least, np.where(linked, least, len(linked)).min(1)
    return least


def test_one_row_of_each_group_stays_with_its_columns(spark):
    rows = [(i % 5 + 10 * (i // 5), prose(i % 5, 50), "x") for i in range(20)]
    rows += [(0, prose(0, 50), "x"), (None, prose(0, 50), "x"), (None, prose(99, 40), "alone")]
    docs = spark.createDataFrame(rows, SCHEMA + ", fp string")
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.select("doc_id", "fp").collect()), key=str) == sorted(
        [(i, "x") for i in range(5)] + [(None, "alone")], key=str)
    assert one_of_each_group(docs.where(F.lit(False))).count() == 0
