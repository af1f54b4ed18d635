"""Document quality by a regularised quadratic discriminant over text statistics.

Statistics of the whole text (character classes, word lengths, repetition) are transformed so
that ordinary texts are near to normally distributed. Each class has its own covariance, shrunk
towards a round one, and a document's score comes from the difference of the two log densities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.common import LOWER_ASCII, saved
from shoplens.sources.tables import read_table

CHARACTER_CLASSES = [bytes(range(65, 91)), bytes(range(97, 123)), b"0123456789", b".,;:'\"()-?",
                     b"!", b"|", b"#$%&*+/<=>@[\\]^_`{}~", b" ", b"\n\r\t", bytes(range(128, 256))]
CLASS_OF_BYTE = np.array([[b in c for c in CHARACTER_CLASSES] for b in range(256)], float)
N_STATISTICS = len(CHARACTER_CLASSES) + 6
#: Short texts are pulled towards the shares of so many bytes and words of plain text.
PLAIN_BYTES, PLAIN_WORDS, PLAIN_LENGTH = 150, 25, 6
PLAIN_SHARES = np.array([0.02, 0.78, 0, 0.02, 0, 0, 0, 0.16, 0.002, 0.018])


def statistics_of(text: bytes) -> np.ndarray:
    """The transformed statistics of one text; zeros for an empty one. Words of a line that the
    text repeats count once, as repeated headings are no sign of junk."""
    lines = text.split(b"\n")
    words = b"\n".join(dict.fromkeys(lines)).translate(LOWER_ASCII).split()
    n, n_words = len(text), len(words)
    if not n_words:
        return np.zeros(N_STATISTICS)
    shares = (np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ CLASS_OF_BYTE
              + PLAIN_BYTES * PLAIN_SHARES) / (n + PLAIN_BYTES)
    lengths = np.fromiter(map(len, words), float, n_words)
    size = n_words + PLAIN_WORDS
    mean = (lengths.sum() + PLAIN_WORDS * PLAIN_LENGTH) / size
    deviation = ((lengths - mean) ** 2).sum() + PLAIN_WORDS * PLAIN_LENGTH ** 2 / 4
    return np.r_[np.sqrt(shares), np.log(n + PLAIN_BYTES), np.log(mean), np.log(deviation / size),
                 (len(set(words)) + PLAIN_WORDS) / size ** 0.9,
                 (len(set(zip(words, words[1:]))) + PLAIN_WORDS) / (size - 1),
                 np.log((len(lines) + 1) / size)]


def text_statistics(text: Column) -> Column:
    """The statistics of ``text`` as an array of doubles; a null text counts as empty."""

    @F.arrow_udf("array<double>")
    def statistics(texts: pa.Array) -> pa.Array:
        rows = [statistics_of(t.as_py() or b"") for t in texts.cast(pa.binary())]
        flat = np.concatenate(rows) if rows else np.zeros(0)
        return pa.ListArray.from_arrays(
            pa.array(np.arange(len(rows) + 1, dtype=np.int32) * N_STATISTICS), pa.array(flat))

    return statistics(text)


@dataclass
class QuadraticDiscriminant:
    """Two normal densities. ``factors`` are inverse Cholesky factors of the covariances."""

    means: list[np.ndarray]
    factors: list[np.ndarray]
    offset: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row of ``x``."""
        zero, one = (((x - m) @ f.T) ** 2 for m, f in zip(self.means, self.factors))
        odds = self.offset + (zero.sum(1) - one.sum(1)) / 2
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def fit_discriminant(rows: DataFrame, shrinkage: float = 0.02) -> QuadraticDiscriminant | float:
    """Fit on ``(x array<double>, y int)`` rows; rows with a null are left out.

    Only sums reach the driver. A class of no more rows than statistics has no covariance of its
    own; the fit is then the smoothed share of class 1, the same score for every text."""

    def sums(batches):
        total = np.zeros((2, 1 + N_STATISTICS, 1 + N_STATISTICS))
        for batch in batches:
            x = np.array(batch.column(0).flatten()).reshape(-1, N_STATISTICS)
            x, y = np.c_[np.ones(len(x)), x], np.array(batch.column(1))
            for c in (0, 1):
                total[c] += x[y == c].T @ x[y == c]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())],
                                         ["cell", "value"])

    total = np.zeros((2, 1 + N_STATISTICS, 1 + N_STATISTICS))
    known = rows.select("x", F.col("y").cast("int")).where("x is not null and y in (0, 1)")
    for r in known.mapInArrow(sums, "cell bigint, value double").groupBy("cell").agg(
            F.sum("value").alias("value")).collect():
        total.flat[r.cell] = r.value
    n = total[:, 0, 0]
    if n.min() <= N_STATISTICS:
        return float((n[1] + 1) / (n.sum() + 2))
    means, factors, offset = [], [], np.log(n[1] / n[0])
    for c, sign in ((0, 1), (1, -1)):
        mean = total[c, 0, 1:] / n[c]
        own = total[c, 1:, 1:] / n[c] - np.outer(mean, mean)
        spread = np.diag(own).mean()
        root = np.linalg.cholesky((1 - shrinkage) * own
                                  + shrinkage * (spread + 1e-6) * np.eye(N_STATISTICS))
        means.append(mean)
        factors.append(np.linalg.inv(root))
        offset += sign * np.log(np.diag(root)).sum()
    return QuadraticDiscriminant(means, factors, float(offset))


def quality_score(statistics: Column, model: QuadraticDiscriminant | float) -> Column:
    """The score of texts with the given ``text_statistics``."""
    if isinstance(model, float):
        return F.lit(model)

    @F.arrow_udf("double")
    def score(x: pa.Array) -> pa.Array:
        return pa.array(model.score(np.array(x.flatten()).reshape(-1, N_STATISTICS)))

    return score(statistics)


def held_out(doc_id: Column) -> Column:
    """Rows whose labels no model may learn from: a quarter, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def learn_quality(statistics: DataFrame, labels: DataFrame) -> QuadraticDiscriminant | float:
    """A model of ``labels.quality`` from ``(doc_id, x)`` rows, without the held-out labels."""
    known = labels.where(~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("y"))
    return fit_discriminant(statistics.join(known, "doc_id"))


def document_quality(spark: SparkSession, base: str, threshold: float = 0.7) -> DataFrame:
    """Score the whole ``documents`` table, and say which documents reach ``threshold``."""
    docs = read_table(spark, base, "documents")
    rows = saved(docs.select("doc_id", text_statistics(F.col("text")).alias("x")), "statistics")
    model = learn_quality(rows, read_table(spark, base, "labels"))
    return (rows.withColumn("score", quality_score(F.col("x"), model))
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                    (F.col("score") >= threshold).cast("int").alias("predicted")))


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``threshold``, with all their columns.

    All rows stay if there are too few labels to tell texts apart."""
    text = F.col("text")
    rows = saved(docs.select("doc_id", text_statistics(text).alias("x")), "statistics")
    model = learn_quality(rows, labels)
    if isinstance(model, float):
        return docs
    return docs.where(quality_score(text_statistics(text), model) >= threshold)
