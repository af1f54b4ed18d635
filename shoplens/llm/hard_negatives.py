"""Hard negatives for contrastive training: vectors of another label that score nearly as high.

The vectors are written in the order of a Hilbert curve, which keeps neighbours together, and cut
into blocks. A zone map holds the least and greatest value of every dimension in a block; interval
arithmetic on it bounds the scores that an anchor can reach there. Only blocks whose bounds meet a
window of scores that the anchor asks for are read and scored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplens.llm.common import saved
from shoplens.llm.vectors import matrix, scaled_vectors, summed
from shoplens.operators.relational import row_positions
from shoplens.sources.tables import read_table

#: Vectors in a block; anchors and vectors in a task; scores held at once.
BLOCK, GROUP, STRIPE, SCORES = 1024, 65536, 65536, 1 << 22
CURVE_DIMS, CURVE_BITS = 8, 7
#: Scaled entries stay below this, so that scores of up to 4,096 dimensions are exact as doubles.
MOST = 2.0 ** 20


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place on the Hilbert curve of each row of ``cells``, whole numbers below ``2 ** bits``;
    dimensions times ``bits`` may be 63 at most. After Skilling (2004)."""
    x = cells.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in x:
            set_ = (axis >> bit & 1).astype(bool)
            swapped = np.where(set_, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(set_, low, swapped)
            axis ^= swapped
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turned = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turned
    index = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            index = index << 1 | axis >> bit & 1
    return index


def curve_place(vectors: DataFrame, vec: str) -> Column:
    """The place of ``vec`` on a Hilbert curve through the dimensions of greatest variance."""
    sums = summed(vectors.select(vec), lambda x: np.r_[
        [np.full(x.shape[1], float(len(x)))], [x.sum(0)], [(x.astype(float) ** 2).sum(0)]], "double")
    n, total, squares = sums.reshape(3, -1) if len(sums) else np.ones((3, 1))
    mean, variance = total / n, squares / n - (total / n) ** 2
    dims = np.argsort(-variance, kind="stable")[:CURVE_DIMS]
    width = 6 * np.sqrt(np.maximum(variance[dims], 1e-9)) / (1 << CURVE_BITS)

    @F.arrow_udf("bigint")
    def place(vectors: pa.Array) -> pa.Array:
        cells = (matrix(vectors)[:, dims] - mean[dims]) / width + (1 << CURVE_BITS - 1)
        return pa.array(hilbert_index(np.clip(cells, 0, (1 << CURVE_BITS) - 1), CURVE_BITS))

    return place(F.col(vec))


def _best(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``k`` highest allowed scores of each row; ties to the first column."""
    scores = np.where(allowed, scores, -np.inf)
    k = min(k, scores.shape[1])
    least = np.partition(scores, -k, axis=1)[:, -k:].min(1, keepdims=True)
    rows, columns = np.nonzero(allowed & (scores >= least))
    order = np.lexsort((columns, -scores[rows, columns], rows))
    rows, columns = rows[order], columns[order]
    first = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    return rows[first], columns[first]


def zone_maps(ordered: DataFrame, floor_rank: int) -> DataFrame:
    """``(block, low, high, labels, anchors)``: the bounds and labels of the vectors in each block.

    ``anchors`` lists the anchors in it, each with its ``floor``: the score that ``floor_rank`` other
    rows of its label in the block reach. A block may be described in several parts."""

    def describe(batches):
        for batch in batches:
            blocks = np.asarray(batch["block"])
            ends = np.r_[np.flatnonzero(np.diff(blocks)) + 1, len(blocks)]
            out, start = [], 0
            for end in ends[ends > 0]:
                rows = batch.slice(start, end - start)
                x, labels = matrix(rows["vec"]).astype(float), np.asarray(rows["label"])
                own = np.flatnonzero(np.asarray(rows["anchor"].fill_null(False).cast(pa.int8())))
                scores = np.where(labels[own, None] == labels, x[own] @ x.T, -np.inf)
                scores[np.arange(len(own)), own] = -np.inf
                floors = np.sort(scores, 1)[:, -floor_rank] if len(x) >= floor_rank else np.full(len(own), -np.inf)
                anchors = rows.select(["place", "id", "label", "vec"]).take(pa.array(own)).to_pylist()
                out.append({"block": int(blocks[start]), "low": x.min(0).tolist(), "high": x.max(0).tolist(),
                            "labels": np.unique(labels).tolist(),
                            "anchors": [a | {"floor": f} for a, f in zip(anchors, floors.tolist())]})
                start = end
            if out:
                yield pa.RecordBatch.from_pylist(out, schema)

    anchor = pa.struct([("place", pa.int64()), ("id", pa.int64()), ("label", pa.int64()),
                        ("vec", pa.list_(pa.int64())), ("floor", pa.float64())])
    schema = pa.schema([("block", pa.int64()), ("low", pa.list_(pa.float64())),
                        ("high", pa.list_(pa.float64())), ("labels", pa.list_(pa.int64())),
                        ("anchors", pa.list_(anchor))])
    return ordered.mapInArrow(describe, (
        "block bigint, low array<double>, high array<double>, labels array<bigint>, anchors "
        "array<struct<place: bigint, id: bigint, label: bigint, vec: array<bigint>, floor: double>>"))


def _cells(anchors: DataFrame, others: DataFrame, n_stripes: int, function, schema: str) -> DataFrame:
    """``function(anchors, others)`` for every group of anchors and stripe of the others."""
    stripes = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n_stripes - 1).cast("bigint")))
    return (anchors.withColumn("stripe", stripes).groupBy("group", "stripe")
            .cogroup(others.groupBy("group", "stripe")).applyInArrow(function, schema))


def blocks_to_read(anchors: DataFrame, zones: DataFrame, n_groups: int, n_stripes: int,
                   same_label: bool) -> DataFrame:
    """``(group, block)``: the blocks that may hold a score in a window of one of the group's anchors,
    in a row of the same label or of another one."""

    def choose(a: pa.Table, z: pa.Table) -> pa.Table:
        needed = np.zeros(len(z), bool)
        if len(a) and len(z):
            low, high = (matrix(z[c].combine_chunks()) for c in ("low", "high"))
            names, label = np.unique(np.asarray(a["label"]), return_inverse=True)
            lists = z["labels"].combine_chunks()
            zone = np.repeat(np.arange(len(z)), np.asarray(lists.value_lengths()))
            present = np.zeros((len(names), len(z)), bool)
            at = np.searchsorted(names, found := np.asarray(lists.flatten()))
            known = names[np.minimum(at, len(names) - 1)] == found
            present[at[known], zone[known]] = True
            wanted = present if same_label else np.bincount(zone, minlength=len(z)) > present
            x, least, most = (matrix(a[c].combine_chunks()) for c in ("vec", "least", "most"))
            step = max(1, SCORES // len(z))
            for i in range(0, len(a), step):
                up, down = np.maximum(x[i:i + step], 0), np.minimum(x[i:i + step], 0)
                lower, upper = up @ low.T + down @ high.T, up @ high.T + down @ low.T
                for j in range(least.shape[1]):
                    meets = (upper >= least[i:i + step, j, None]) & (lower <= most[i:i + step, j, None])
                    needed |= (meets & wanted[label[i:i + step]]).any(0)
        return pa.table({"group": z["group"], "block": z["block"]}).filter(pa.array(needed))

    spread = zones.select("block", "low", "high", "labels", F.pmod("block", F.lit(n_stripes)).alias("stripe"),
                          F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n_groups - 1).cast("bigint")))
                          .alias("group"))
    return _cells(anchors, spread, n_stripes, choose, "group bigint, block bigint").distinct()


def rows_in_windows(anchors: DataFrame, ordered: DataFrame, blocks: DataFrame, n_stripes: int,
                    k: int, same_label: bool) -> DataFrame:
    """``(place, window, rank, id, score)``: for each window of each anchor, the ``k`` highest scores
    in it among other rows of the same label, or rows of another one; ties to the smaller id."""

    def score(a: pa.Table, c: pa.Table) -> pa.Table:
        parts = []
        if len(a) and len(c):
            c = c.sort_by([("id", "ascending"), ("place", "ascending")])
            x, y = (matrix(t["vec"].combine_chunks()).astype(float) for t in (a, c))
            least, most = (matrix(a[n].combine_chunks()) for n in ("least", "most"))
            own, ids = np.asarray(a["place"]), np.asarray(c["id"])
            labels, others, places = np.asarray(a["label"]), np.asarray(c["label"]), np.asarray(c["place"])
            step = max(1, SCORES // len(c))
            for i in range(0, len(a), step):
                at = slice(i, i + step)
                scores = x[at] @ y.T
                allowed = (labels[at, None] == others) == same_label
                allowed &= own[at, None] != places
                for j in range(least.shape[1]):
                    inside = allowed & (scores >= least[at, j, None]) & (scores <= most[at, j, None])
                    rows, columns = _best(scores, inside, k)
                    parts.append((own[at][rows], np.full(len(rows), j), ids[columns], places[columns],
                                  scores[rows, columns].astype(np.int64)))
        columns = [np.concatenate(p) for p in zip(*parts)] if parts else [np.zeros(0, np.int64)] * 5
        return pa.table(dict(zip(("place", "window", "id", "other", "score"), columns)))

    needed = ordered.select("block", "place", "id", "label", "vec").join(blocks, "block") \
        .withColumn("stripe", F.pmod("place", F.lit(n_stripes)))
    found = _cells(anchors, needed, n_stripes, score,
                   "place bigint, window bigint, id bigint, other bigint, score bigint")
    order = Window.partitionBy("place", "window").orderBy(F.desc("score"), "id", "other")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 10,
                   percent: tuple[int, int] = (30, 90)) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``vectors (id, label, vec)`` holds whole numbers, all vectors of one length, no nulls. A row's
    score is its inner product with the anchor. An anchor's positives are the highest scores among
    the other rows of its label; a positive's negatives are the highest ones of other labels that
    reach ``percent`` of its score. Ties go to the smaller id. Repeated rows are rows of their own."""
    spark = vectors.sparkSession
    placed = vectors.select(F.col("id").cast("bigint").alias("id"), F.col("label").cast("bigint").alias("label"),
                            "vec", anchor.alias("anchor"), curve_place(vectors, "vec").alias("curve"))
    ordered = saved(row_positions(placed, ["curve", "id", "label", "vec"], "place").withColumn(
        "block", F.floor(F.col("place") / BLOCK)), "ordered-vectors")
    zones = saved(zone_maps(ordered, positives), "zones")
    listed = row_positions(zones.select(F.explode("anchors").alias("a")).select("a.*"), ["place"], "number")
    anchors = saved(listed.withColumn("group", F.floor(F.col("number") / GROUP)).withColumn(
        "least", F.array("floor")).withColumn("most", F.array(F.lit(float("inf")))).drop("number", "floor"),
        "anchors")
    n_groups = (anchors.agg(F.max("group")).first()[0] or 0) + 1
    n_stripes = max(-(-ordered.count() // STRIPE), int(spark.conf.get("spark.sql.shuffle.partitions")))
    near = blocks_to_read(anchors, zones, n_groups, n_stripes, same_label=True)
    best = saved(rows_in_windows(anchors, ordered, near, n_stripes, positives, same_label=True), "positives")
    # a missing positive leaves a window that no score can be in
    scores = [F.coalesce(F.max(F.when(F.col("rank") == i + 1, F.col("score"))).cast("double"),
                         F.lit(float("nan"))) for i in range(positives)]
    windows = best.groupBy("place").agg(F.array(*scores).alias("scores"))
    bounds = [F.transform("scores", lambda s: s * p / 100).alias(n) for n, p in zip(("least", "most"), percent)]
    asking = saved(anchors.drop("least", "most").join(windows, "place").select(
        "group", "place", "id", "label", "vec", *bounds), "windows")
    far = blocks_to_read(asking, zones, n_groups, n_stripes, same_label=False)
    found = rows_in_windows(asking, ordered, far, n_stripes, negatives, same_label=False)
    chosen = best.select("place", (F.col("rank") - 1).alias("window"), F.col("id").alias("positive_id"),
                         F.col("score").alias("positive_score"))
    return (found.join(chosen, ["place", "window"])
            .join(anchors.select("place", F.col("id").alias("anchor_id")), "place")
            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))


def embedding_negatives(spark: SparkSession, base: str) -> DataFrame:
    """Hard negatives of every hundredth row of ``embeddings``, scored in steps of 1/256.

    Rows without an id, a label or a usable vector take no part. Every seventh row counts under the
    next label, as a share of wrong labels that the miner has to live with."""
    rows = read_table(spark, base, "embeddings").where("vec_id is not null and label is not null")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = scaled_vectors(rows, "embedding", scale=256, most=MOST)
    return hard_negatives(vectors.select(F.col("vec_id").alias("id"), label.alias("label"),
                                         F.col("embedding").alias("vec")), F.col("id") % 100 == 0)
