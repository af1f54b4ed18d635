import hashlib

from pyspark.sql import functions as F

from shoplens.llm.merkle import edit_trial, edited_paragraphs, fingerprint, likeness, merkle_tree, paragraphs
from tests.llm.samples import ODD_ROWS, SCHEMA, prose


def test_edit_trial_equals_plain_python(spark):
    rows = [r for r in ODD_ROWS if r[0]] + [(i, prose(i, 20 * i)) for i in range(1, 25)]
    rows.append((50, prose(3, 60)))
    got = edit_trial(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    order = sorted({(i, t or "") for i, t in rows}, reverse=True)
    want = {}
    for k, (i, t) in enumerate(order):
        cut = len(t) // 3
        edited = t[:len(t) - cut] + order[(k + 1) % len(order)][1][:cut]
        want[i] = (len(t), hashlib.sha256(edited.encode()).hexdigest())
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_chars, r.edited_sha256) for r in got} == want
    by_id = {r.doc_id: r for r in got}
    assert by_id[3].fingerprint == by_id[50].fingerprint
    assert len({r.fingerprint for r in got}) == len({t or "" for _, t in rows})
    assert all(by_id[i].near_edited > 0.4 and by_id[i].near_next < 0.2 for i in range(10, 25))


def test_missing_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "abc def"), (None, "abc def"), (1, None)], SCHEMA)
    assert edit_trial(docs).count() == 3
    assert edit_trial(docs.limit(0)).count() == 0


def test_branches_locate_an_edit(spark):
    old = prose(4, 400)
    at = old.index("\n", len(old) // 2) + 1
    new = old[:at] + "A sentence that was not there before, long enough to stand alone. " + old[at:]
    row = spark.createDataFrame([(old, new)], "a string, b string").select(
        paragraphs(F.col("b")).alias("parts"), merkle_tree(F.col("a")).alias("x"),
        merkle_tree(F.col("b")).alias("y")).select(
        "parts", "x", "y", edited_paragraphs(F.col("x"), F.col("y")).alias("edited"),
        edited_paragraphs(F.col("x"), F.col("x")).alias("none"),
        likeness(fingerprint(F.col("x")), fingerprint(F.col("y"))).alias("near")).first()
    assert "".join(row.parts) == new
    assert row.none == [] and any("not there before" in row.parts[i] for i in row.edited)
    assert len(row.edited) < 6 and 0.8 < row.near < 1
    assert len(set(row.x.sections) & set(row.y.sections)) >= len(row.x.sections) - 3
