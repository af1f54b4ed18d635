import random
import re
from zlib import crc32

import numpy as np
from pyspark.sql import functions as F

from shoplens.llm.quality import N_STATISTICS, fit_discriminant, good_documents, learn_quality, quality_score, text_statistics
from shoplens.llm.toxicity import (ExampleIndex, _sketch, civil_documents, learn_toxicity, term_list,
                                   toxicity_of, vector_of)
from tests.llm.samples import ODD_ROWS, SCHEMA, prose

# invented insults, so that the tests hold no real ones
INSULTS = "grobnik flarn zuckle morbat".split()


def corpus(n=400):
    """Made-up documents with labels: every fourth is shouted junk, every fifth holds insults."""
    rng, docs, labels = random.Random(1), [], []
    for i in range(n):
        text = prose(i, rng.randint(40, 200))
        if i % 4 == 0:
            text = "!! ".join(text.upper().split()) + "!!"
        if i % 5 == 0:
            words = text.split(" ")
            for _ in range(4):
                words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
            text = " ".join(words)
        docs.append((i, text))
        labels.append((i, int(i % 4 != 0), int(i % 5 == 0)))
    return docs, labels


LABELS = "doc_id bigint, quality int, toxic int"


def test_quality_of_documents_whose_labels_were_held_out(spark):
    docs, labels = corpus()
    rows = spark.createDataFrame(docs + ODD_ROWS, SCHEMA).select("doc_id", text_statistics(F.col("text")).alias("x"))
    model = learn_quality(rows, spark.createDataFrame(labels + [(None, 1, 1), (7001, None, None)], LABELS))
    got = rows.select("doc_id", quality_score(F.col("x"), model).alias("s")).collect()
    assert len(got) == len(docs) + len(ODD_ROWS) and all(0 <= r.s <= 1 for r in got)
    held = [r for r in got if r.doc_id is not None and r.doc_id < 400 and crc32(str(r.doc_id).encode()) % 4 == 2]
    assert len(held) > 60 and np.mean([(r.s >= 0.7) == (r.doc_id % 4 != 0) for r in held]) > 0.95


def test_discriminant_equals_the_densities(spark):
    rng = np.random.default_rng(3)
    x = np.r_[rng.standard_normal((300, N_STATISTICS)), 2 * rng.standard_normal((200, N_STATISTICS)) + 1]
    y = np.r_[np.zeros(300, int), np.ones(200, int)]
    model = fit_discriminant(spark.createDataFrame(
        [(v.tolist(), int(c)) for v, c in zip(x, y)] + [(None, 1)], "x array<double>, y int"), 0.1)
    logs = []
    for c in (0, 1):
        own = x[y == c]
        cov = np.cov(own.T, bias=True)
        cov = 0.9 * cov + 0.1 * (np.diag(cov).mean() + 1e-6) * np.eye(N_STATISTICS)
        d = x - own.mean(0)
        logs.append(np.log(len(own)) - np.linalg.slogdet(cov)[1] / 2 - (d @ np.linalg.inv(cov) * d).sum(1) / 2)
    assert np.allclose(model.score(x), 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500))))


def test_without_both_classes_the_score_is_the_share(spark):
    rows = spark.createDataFrame([([0.0] * N_STATISTICS, 1)] * 3, "x array<double>, y int")
    assert fit_discriminant(rows) == 4 / 5
    assert fit_discriminant(rows.limit(0)) == 1 / 2


def test_toxicity_of_documents_whose_labels_were_held_out(spark):
    docs, labels = corpus()
    model, terms = learn_toxicity(spark.createDataFrame(docs + ODD_ROWS, SCHEMA),
                                  spark.createDataFrame(labels + [(None, 1, 1), (7001, None, None)], LABELS))
    assert {w.encode() for w in INSULTS} <= set(model.vocabulary)
    got = terms.select("doc_id", toxicity_of(F.col("terms"), model).alias("t")).collect()
    assert len(got) == len(docs) + len(ODD_ROWS) and all(0 <= r.t.score <= 1 for r in got)
    held = [r for r in got if r.doc_id is not None and r.doc_id < 400 and crc32(str(r.doc_id).encode()) % 3 == 1]
    assert all((r.t.score >= 0.7) == (r.doc_id % 5 == 0) for r in held)
    assert all(set(r.t.evidence) <= {i for i in range(0, 400, 5)} for r in held if r.doc_id % 5 == 0)


def test_many_rare_insults_are_recognised(spark):
    """150 invented insults, each in a few of the toxic examples and in no other text."""
    rng, docs, labels = random.Random(9), [], []
    insults = ["".join(rng.choices("qxzjkwv", k=7)) for _ in range(150)]
    for i in range(1600):
        text = prose(i, rng.randint(60, 150)).split(" ")
        for word in rng.sample(insults, 3) if i % 4 == 0 else ():
            text.insert(rng.randrange(len(text)), word)
        docs.append((i, " ".join(text)))
        labels.append((i, 1, int(i % 4 == 0)))
    model, terms = learn_toxicity(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(labels, LABELS))
    got = terms.select("doc_id", toxicity_of(F.col("terms"), model).alias("t")).collect()
    held = [(r.t.score >= 0.7, r.doc_id % 4 == 0) for r in got if crc32(str(r.doc_id).encode()) % 3 == 1]
    assert np.mean([said for said, toxic in held if toxic]) > 0.9
    assert np.mean([said for said, toxic in held if not toxic]) < 0.02


def test_fewer_examples_leave_the_verdicts(spark):
    # made-up texts: half of those with 'flarn' are toxic, too few for a verdict; all with 'grobnik' are
    rng, docs, labels = random.Random(4), [], []
    for i in range(1500):
        toxic = i % 10 == 0
        word = ("flarn" if rng.random() < 0.6 else "grobnik") if toxic else "flarn" if rng.random() < 0.05 else ""
        docs.append((i, f"{prose(i, 30)} {word}"))
        labels.append((i, 1, int(toxic)))
    table, known = spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(labels, LABELS)
    verdicts = []
    for n in (10_000, 100):
        model, terms = learn_toxicity(table, known, max_examples=n)
        assert b"flarn" in model.vocabulary
        verdicts.append({r.doc_id for r in terms.select("doc_id", toxicity_of(F.col("terms"), model).alias("t"))
                        .where("t.score >= 0.7").collect()})
    assert verdicts[0] == verdicts[1] == {i for i, text in docs if text.endswith("grobnik")}


def test_only_copies_share_a_sketch(spark):
    shared = prose(77, 12)
    texts = [f"{prose(i, 30)} {shared}" for i in range(60)] + ["one", "two", "one two", "two three", "", "ONE!"]
    rows = spark.createDataFrame(list(enumerate(texts)), SCHEMA).select("doc_id", _sketch(F.col("text")).alias("s"))
    sketches = [tuple(r.s) for r in rows.orderBy("doc_id").collect()]
    assert len(set(sketches)) == len(texts) - 1 and sketches[60] == sketches[65]


def test_nearest_examples_equal_brute_force():
    rng = np.random.default_rng(8)
    idf = rng.random(12) + 0.5
    lists = [rng.integers(0, 12, rng.integers(1, 6)).tolist() for _ in range(500)]
    vectors = [vector_of(t, idf) for t in lists]
    postings = [[(i, v[t]) for i, v in enumerate(vectors) if t in v] for t in range(12)]
    index = ExampleIndex(idf, np.zeros(500), np.arange(500), [np.array([i for i, _ in p], np.int64) for p in postings],
                         [np.array([w for _, w in p]) for p in postings], 0.1)
    for query in lists[:60]:
        q = vector_of(query, idf)
        cosines = np.array([sum(w * v.get(t, 0) for t, w in q.items()) for v in vectors])
        near, scores = index.nearest(query, 15)
        assert np.allclose(scores, np.sort(cosines)[::-1][:15]) and np.allclose(cosines[near], scores)


def test_filters_keep_rows_whole_and_small_tables_alive(spark):
    docs, labels = corpus(200)
    table = spark.createDataFrame([(*d, "x") for d in docs + ODD_ROWS], SCHEMA + ", score string")
    known = spark.createDataFrame(labels, LABELS)
    for keep, wanted in ((good_documents, lambda i: i % 4 != 0), (civil_documents, lambda i: i % 5 != 0)):
        kept = keep(table, known)
        assert kept.columns == table.columns
        ids = {r.doc_id for r in kept.collect()}
        right = np.mean([(i in ids) == wanted(i) for i in range(200)])
        assert right > 0.9, (keep, right)
        assert keep(table.limit(0), known.limit(0)).count() == 0
    assert civil_documents(table, known.limit(0)).count() == table.count()
    assert good_documents(table, known.limit(0)).count() == table.count()


def test_term_positions(spark):
    vocabulary = [b"abc", b"abcd~", b"x"]
    rows = spark.createDataFrame([("Abc, abcdef ABCDEF-x",), (None,), ("",)], "t string")
    assert [r[0] for r in rows.select(term_list(F.col("t"), vocabulary)).collect()] == [[0, 1, 1, 2], [], []]
