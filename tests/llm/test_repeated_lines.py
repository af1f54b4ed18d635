import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm.repeated_lines import (BloomFilter, DOCUMENTS_WITHOUT_REPEATS_SQL,
                                         documents_without_repeats, drop_repeated_lines)
from tests.compare import assert_matches
from tests.llm.samples import ODD_ROWS, prose

BLANK = " \t\n\x0b\x0c\r"


def plain(rows, min_chars=10):
    """The expected result for rows of distinct ids."""
    def key(line):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANK))
    first = {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        for line in (text or "").split("\n"):
            first.setdefault(key(line), i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < min_chars or first[key(x)] == i]
        out.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return out


def test_lines_equal_brute_force(spark):
    menu = ["Home | Shop | About us", "  HOME | shop | About us\t", "© 2024 Ünï Shop Ltd.", "short", "　wide blank stays　"]
    rows = [(i, "\n".join([menu[i % 5], prose(i % 25, 40), menu[(i * 7) % 5], ""])) for i in range(60)]
    rows += [(500, "same line twice\nsame line twice"), (501, None), (502, ""), (503, "\n\n\n"),
             (504, "x" * 300_000 + "\nsame line twice\n" + "line %d\n" * 5000), (505, "\r\nSAME LINE TWICE\r\n")]
    docs = spark.createDataFrame([(i, t, 7, "x") for i, t in rows], "doc_id bigint, text string, n_lines int, line string")
    got = drop_repeated_lines(docs.repartition(7))
    assert sorted(map(tuple, got.collect())) == sorted(plain(rows))


def test_a_full_filter_changes_nothing(spark, monkeypatch):
    rows = [(i, f"{prose(i, 30)}\n{prose(i % 9, 30)}") for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    monkeypatch.setattr(BloomFilter, "holds", lambda self, hashes: np.ones(len(hashes), bool))
    assert sorted(map(tuple, drop_repeated_lines(docs).collect())) == sorted(plain(rows))


def test_odd_rows_have_a_defined_result(spark):
    odd = [(None, "a line of no document"), (3, "a line of no document"), (None, "a line of no document"),
           (4, "one row, written twice"), (4, "one row, written twice")]
    docs = spark.createDataFrame(list(ODD_ROWS) + odd, "doc_id bigint, text string")
    got = sorted(map(tuple, drop_repeated_lines(docs).where("n_dropped > 0").collect()), key=str)
    assert got == [(None, "", 1, 1)] * 2  # a row without an id comes last; equal rows are one document
    assert drop_repeated_lines(docs).count() == len(ODD_ROWS) + 5
    assert drop_repeated_lines(docs.where(F.lit(False))).count() == 0


def test_filter_misses_no_member():
    rng = np.random.default_rng(2)
    members, others = (rng.integers(0, 2 ** 64, 20_000, np.uint64) for _ in range(2))
    seen = BloomFilter(19)
    seen.add(members)
    assert seen.holds(members).all() and seen.holds(others).mean() < 0.02


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_documents_equal_sql(spark, request, folder):
    base = request.getfixturevalue(folder)
    assert_matches(documents_without_repeats(spark, base), base, DOCUMENTS_WITHOUT_REPEATS_SQL)
