"""Toxic documents by their nearest labelled examples.

Texts become TF-IDF vectors of their words and beginnings of words, with document frequencies of the
whole corpus. A term also weighs as much as it is evidence: by how much more toxic examples use it than
others, in standard errors, so that texts are near for what makes them toxic and not for their subject.
A text's score is the similarity-weighted vote of the labelled examples nearest by cosine. The exact
nearest ones come from an inverted index in blocks: for each block and term it knows the largest
weight, so whole blocks that cannot reach the best examples found so far are left out.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from math import log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.common import saved
from shoplens.sources.tables import read_table

#: ASCII letters in lower case and digits stay, as do the bytes of other letters.
WORD_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() or b > 127 else 32 for b in range(128)) \
    + bytes(range(128, 256))
STEM_BYTES = (2, 3, 4, 5)
BLOCK = 1024
#: Words added to a text's length when the share of a term is taken, so that short texts do not stand out.
PLAIN_WORDS = 20
#: Each factor makes another order of the 32-bit hashes, modulo a prime just below 2**31.
HASH_FACTORS = np.array([1103515245, 69069, 1664525, 1812433253], np.uint64)
PRIME = np.uint64(2**31 - 1)
#: Examples whose cosines differ by less are equally near: their terms of little weight say nothing.
TIE = 0.02


def _words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


def _terms_of(word: bytes) -> list[bytes]:
    """The terms that ``word`` counts for: itself, and its beginnings, marked by ``~``."""
    return [word] + [word[:n] + b"~" for n in STEM_BYTES if len(word) > n]


def _sketch(text: Column) -> Column:
    """The least hashes of the three-word shingles of ``text`` under several hash functions: only
    near copies share them all. Texts of fewer words have the hash of the whole."""

    @F.arrow_udf("array<bigint>")
    def least(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts.cast(pa.binary()):
            words = _words(text.as_py())
            shingles = list(zip(words, words[1:], words[2:])) or [words]
            hashes = np.fromiter((crc32(b" ".join(s)) for s in shingles), np.uint64, len(shingles))
            out.append([int((hashes * f % PRIME).min()) for f in HASH_FACTORS])
        return pa.array(out, pa.list_(pa.int64()))

    return least(text)


def telling_terms(examples: DataFrame) -> dict[bytes, float]:
    """Every term of ``examples (text, toxic)`` that toxic ones use more than others, with its evidence:
    the difference of the mean shares of the two classes, as square roots, in standard errors.

    Only what exceeds a limit counts, so that chance adds little. It is two errors for up to 320 toxic
    examples and grows with the fourth root of their number, as they have more terms that differ by
    chance; a term of 5 out of 300 toxic examples and no other one passes, or of 15 out of 3,000."""

    def count(batches):
        sums: dict[bytes, list[float]] = {}
        for batch in batches:
            for text, label in zip(batch.column(0).cast(pa.binary()), batch.column(1).to_pylist()):
                counts, words, at = Counter(), _words(text.as_py()), 2 * bool(label)
                for word, n in Counter(words).items():
                    for term in _terms_of(word):
                        counts[term] += n
                for term, n in counts.items():
                    share = n / (len(words) + PLAIN_WORDS)
                    total = sums.setdefault(term, [0.0] * 4)
                    total[at] += share ** 0.5
                    total[at + 1] += share
        columns = [list(sums), *(list(c) for c in zip(*sums.values()))] if sums else [[]] * 5
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.binary())] + [
            pa.array(c, pa.float64()) for c in columns[1:]], ["t", "s0", "q0", "s1", "q1"])

    size = {r.toxic: r["count"] for r in examples.groupBy("toxic").count().collect()}
    if not size.get(0) or not size.get(1):
        return {}
    limit = max(2.0, (size[1] / 20) ** 0.25)
    sums = examples.select("text", "toxic").mapInArrow(
        count, "t binary, s0 double, q0 double, s1 double, q1 double").groupBy("t").agg(
        *[F.sum(c).alias(c) for c in ("s0", "q0", "s1", "q1")])
    mean = [F.col(f"s{c}") / size[c] for c in (0, 1)]
    error = [(F.greatest(F.col(f"q{c}") / size[c] - mean[c] ** 2, F.lit(0.0)) + 1e-5) / size[c] for c in (0, 1)]
    evidence = (mean[1] - mean[0]) / F.sqrt(error[0] + error[1]) - limit
    found = sums.select("t", evidence.alias("evidence")).where("evidence > 0").toArrow()
    return dict(sorted(zip(found["t"].to_pylist(), found["evidence"].to_pylist())))


def term_list(text: Column, vocabulary: list[bytes]) -> Column:
    """The terms of ``text`` as positions in ``vocabulary``, once for each occurrence."""
    position = {t: i for i, t in enumerate(vocabulary)}
    known: dict[bytes, list[int]] = {}

    @F.arrow_udf("array<int>")
    def find(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts.cast(pa.binary()):
            found = []
            for word, n in Counter(_words(text.as_py())).items():
                places = known.get(word)
                if places is None:
                    if len(known) > 300_000:
                        known.clear()
                    places = known[word] = [position[t] for t in _terms_of(word) if t in position]
                found += places * n
            out.append(sorted(found))
        return pa.array(out, pa.list_(pa.int32()))

    return find(text)


@dataclass
class ExampleIndex:
    """Labelled vectors of unit length, by term and block. ``rows`` and ``weights`` hold the postings
    of a term in ascending order of example; ``idf`` is the weight of each term."""

    idf: np.ndarray
    labels: np.ndarray
    ids: np.ndarray
    rows: list[np.ndarray]
    weights: list[np.ndarray]
    base_rate: float
    #: How many labelled documents an example of class 0 and of class 1 stands for.
    stands_for: tuple[float, float] = (1.0, 1.0)

    def __post_init__(self):
        edges = np.arange(0, len(self.labels) + BLOCK, BLOCK)
        self.starts = np.array([np.searchsorted(r, edges) for r in self.rows]).reshape(-1, len(edges))
        self.maxima = np.zeros((len(self.rows), len(edges) - 1))
        for rows, weights, maxima in zip(self.rows, self.weights, self.maxima):
            np.maximum.at(maxima, rows // BLOCK, weights)

    def nearest(self, terms: list[int], k: int, ties: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Positions and cosines of the ``k`` nearest examples, those of cosine 0 left out. With
        ``ties``, all that are as near as the last of them follow."""
        query = vector_of(terms, self.idf)
        listed, factors = list(query), np.array(list(query.values()))
        bound = factors @ self.maxima[listed]
        best, scores, top, least = [np.zeros(0, np.int64)], [np.zeros(0)], np.zeros(0), 0.0
        for b in np.argsort(-bound, kind="stable").tolist():
            if bound[b] <= 0 or bound[b] < least:
                break
            starts = self.starts[listed, b:b + 2].tolist()
            rows = np.concatenate([self.rows[t][i:j] for t, (i, j) in zip(listed, starts)])
            parts = np.concatenate([w * self.weights[t][i:j]
                                    for t, w, (i, j) in zip(listed, factors.tolist(), starts)])
            found = np.bincount(rows - b * BLOCK, parts, BLOCK)
            hit = np.flatnonzero((found > 0) & (found >= least))
            best.append(hit + b * BLOCK)
            scores.append(found[hit])
            top = np.sort(np.r_[top, found[hit]])[-k:]
            least = top[0] - TIE if len(top) == k else 0.0
        near, cosines = np.concatenate(best), np.concatenate(scores)
        order = np.lexsort((near, -cosines))
        order = order[:max(k, np.count_nonzero(cosines >= least)) if ties else k]
        return near[order], cosines[order]

    def vote(self, cosines: np.ndarray, near: np.ndarray, k: int) -> tuple[float, float]:
        """The votes for toxicity and all votes of the ``near`` examples, each by its cosine.

        Those tied for the last of ``k`` places share the places left. The toxic share counts every
        example for as many labelled documents as it stands for, so it is that of all labels."""
        places = np.ones(len(near))
        if len(near) > k:
            tied = cosines <= cosines[-1] + TIE
            places[tied] = (k - np.count_nonzero(~tied)) / np.count_nonzero(tied)
        votes, toxic = cosines * places, self.labels[near]
        weighted = votes * np.where(toxic > 0, self.stands_for[1], self.stands_for[0])
        total = float(votes.sum())
        return (total * float(weighted @ toxic / weighted.sum()) if total else 0.0), total


def strength_of(terms: list[int], idf: np.ndarray) -> float:
    """The length of the TF-IDF vector of a term list: how much evidence there is in all."""
    return sum(((1 + log(n)) * idf[t]) ** 2 for t, n in Counter(terms).items()) ** 0.5


def vector_of(terms: list[int], idf: np.ndarray) -> dict[int, float]:
    """The TF-IDF vector of a term list, of length 1."""
    norm = strength_of(terms, idf) or 1.0
    return {t: (1 + log(n)) * idf[t] / norm for t, n in Counter(terms).items()}


@dataclass
class ToxicityModel:
    vocabulary: list[bytes]
    index: ExampleIndex
    #: A quarter of the evidence in an ordinary toxic example. Texts with less are judged with care.
    enough: float = 0.0
    neighbours: int = 15
    prior_weight: float = 1.0


def held_out(doc_id: Column) -> Column:
    """Rows whose labels no model may learn from: a third, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def learn_toxicity(docs: DataFrame, labels: DataFrame, max_examples: int = 3_000
                   ) -> tuple[ToxicityModel, DataFrame]:
    """Learn from the labels that are not held out, from at most ``max_examples`` documents of
    each class, chosen by a hash of their id; votes make up for the labels not taken. Document
    frequencies are those of all ``docs``.

    Also returns ``(doc_id, terms)``, the ``term_list`` of every row of ``docs``."""
    known = labels.where(~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    chosen = None
    for c in (0, 1):
        part = known.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id") \
            .limit(max_examples)
        chosen = part if chosen is None else chosen.unionByName(part)
    texts = saved(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                  .groupBy("toxic", _sketch(F.col("text")).alias("sketch"))  # copies are no new evidence
                  .agg(F.min("doc_id").alias("doc_id"), F.min_by("text", "doc_id").alias("text")),
                  "examples")
    chosen = texts.select("doc_id", "toxic")
    evidence = telling_terms(texts)
    vocabulary = list(evidence)
    terms = saved(docs.select("doc_id", term_list(F.col("text"), vocabulary).alias("terms")), "terms")
    rows = terms.where(F.size("terms") > 0)
    frequency = np.zeros(len(vocabulary))
    for r in rows.select(F.explode(F.array_distinct("terms")).alias("t")).groupBy("t").count() \
            .collect():
        frequency[r.t] = r["count"]
    idf = (1 + np.log((terms.count() + 1) / (frequency + 1))) * np.array(list(evidence.values()))
    share = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    base_rate = (share.get(1, 0) + 1) / (share.get(0, 0) + share.get(1, 0) + 2)
    examples = rows.join(F.broadcast(chosen), "doc_id").select("terms", "toxic", "doc_id").toArrow()
    vectors = [(vector_of(t.as_py(), idf), toxic.as_py(), i.as_py()) for t, toxic, i in zip(*examples)]
    vectors.sort(key=lambda v: (max(v[0], key=v[0].get), v[2]))  # alike examples share blocks
    postings: list[list[tuple[int, float]]] = [[] for _ in vocabulary]
    for i, (vector, _, _) in enumerate(vectors):
        for t, w in vector.items():
            postings[t].append((i, w))
    index = ExampleIndex(idf, np.array([v[1] for v in vectors], float),
                         np.array([v[2] for v in vectors], np.int64),
                         [np.array([i for i, _ in p], np.int64) for p in postings],
                         [np.array([w for _, w in p]) for p in postings], base_rate,
                         tuple(max(1.0, share.get(c, 0) / max_examples) for c in (0, 1)))
    strengths = [strength_of(t.as_py(), idf) for t, toxic in zip(examples["terms"], examples["toxic"]) if toxic.as_py()]
    return ToxicityModel(vocabulary, index, float(np.median(strengths)) / 4 if strengths else 0.0), terms


def toxicity_of(terms: Column, model: ToxicityModel) -> Column:
    """A struct of the ``score`` of a text with these ``terms``, from 0 to 1, and its ``evidence``: the ids of the
    nearest examples, nearest first. Without any telling term the score is the share of toxic
    labels, halved; it weighs more against the examples' votes the less evidence a text has. With under a
    third of ``enough`` no vote could bring the score above two thirds, and no examples are looked up."""
    index, k = model.index, model.neighbours

    @F.arrow_udf("struct<score: double, evidence: array<bigint>>")
    def vote(lists: pa.Array) -> pa.Array:
        scores, evidence = [], []
        for terms in lists.to_pylist():
            strength = strength_of(terms, index.idf) / (model.enough or 1.0)
            near, cosines = index.nearest(terms, k, ties=True) if strength > 1 / 3 else (
                np.zeros(0, np.int64), np.zeros(0))
            prior = model.prior_weight * max(1.0, strength ** -2 if strength else 1.0)
            toxic, votes = index.vote(cosines, near, k)
            scores.append((toxic + prior * index.base_rate / 2) / (votes + prior))
            evidence.append(index.ids[near[:k]].tolist())
        return pa.StructArray.from_arrays(
            [pa.array(scores, pa.float64()), pa.array(evidence, pa.list_(pa.int64()))],
            ["score", "evidence"])

    return vote(terms)


def document_toxicity(spark: SparkSession, base: str, threshold: float = 0.7) -> DataFrame:
    """Score the whole ``documents`` table, and say which documents reach ``threshold``."""
    model, terms = learn_toxicity(read_table(spark, base, "documents"),
                                  read_table(spark, base, "labels"))
    # the term lists are small files, but each takes a search: they are spread over all tasks
    terms = terms.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
    return (terms.select("doc_id", toxicity_of(F.col("terms"), model).alias("found"))
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "found.score",
                    (F.col("found.score") >= threshold).cast("int").alias("predicted"),
                    "found.evidence"))


def civil_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, with all their columns."""
    model, _ = learn_toxicity(docs, labels)
    found = toxicity_of(term_list(F.col("text"), model.vocabulary), model)
    return docs.where(found["score"] < threshold)
