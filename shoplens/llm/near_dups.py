"""Near-duplicate documents by SimHash fingerprints within a small bit distance.

Each text gets a 64-bit fingerprint: a bit is set where more than half of the 64-bit hashes of
its word shingles have it set. Two fingerprints of at most four differing bits agree in at
least four of their eight bytes, so an inverted index over bytes and their positions finds
every such pair. Lists are keyed by three positional bytes at once, which keeps them short. The lists
that a pair shares are counted: four equal bytes make four lists, three only one, and just the pairs
that reach the guaranteed minimum are verified bit by bit. Documents of equal fingerprint are one
entry of the index, whatever their number.

Groups need links that connect them, not all their pairs. Only short lists are paired; fingerprints
of long lists meet where flips of half the bits lead to the same value, and each of these is linked
to the least one there. So the work of a large group grows with its size, not with its square.
"""

from __future__ import annotations

from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplens.llm.common import LOWER_ASCII, row_key, saved
from shoplens.operators.components import connected_components
from shoplens.sources.tables import read_table

HASH_SEED = 42
N_BYTES = 8
SHORT_LIST = 8  # entries of a list that are paired with each other


def _fingerprint(words: list[bytes], shingle_words: int) -> int:
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    n = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, 1 << 16):  # bounds the unpacked bits of a very long text
        part = hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, N_BYTES)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def simhash(text: Column, shingle_words: int) -> Column:
    """The SimHash fingerprint of ``text`` as a signed 64-bit integer.

    A-Z count as a-z; words are runs without ASCII white space. A text of fewer words than a
    shingle is one shingle; a null text or one without words has fingerprint 0."""

    @F.arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        raw = texts.cast(pa.binary())
        return pa.array((_fingerprint((x.as_py() or b"").translate(LOWER_ASCII).split(),
                                      shingle_words) for x in raw), pa.int64())

    return fingerprints(text)


def _postings(fingerprints: DataFrame, max_bits: int, fp: str) -> tuple[DataFrame, int]:
    """The index ``(fp, list, bytes)``, and how many lists values within ``max_bits`` bits share."""
    if not 0 < max_bits < N_BYTES:
        raise ValueError("max_bits must be between 1 and 7")
    shared = N_BYTES - max_bits
    together = max(1, shared - 1)
    masks = [sum(255 << (8 * i) for i in c) for c in combinations(range(N_BYTES), together)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    values = fingerprints.select(F.col(fp).alias("fp")).where("fp is not null").distinct()
    return values.select("fp", F.posexplode(F.array(*[
        F.col("fp").bitwiseAND(F.lit(m).cast("bigint")) for m in signed])).alias("list", "bytes")), comb(shared, together)


def _verified(pairs: DataFrame, min_lists: int, max_bits: int) -> DataFrame:
    """The pairs that share at least ``min_lists`` lists and differ in at most ``max_bits`` bits."""
    tally = pairs.groupBy("src", "dst").agg(F.count("*").alias("lists"))
    return (tally.where(F.col("lists") >= min_lists)
            .where(F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= max_bits).select("src", "dst"))


def close_fingerprints(fingerprints: DataFrame, max_bits: int, fp: str = "fp") -> DataFrame:
    """``(src, dst)``: every pair of distinct values of the bigint column ``fp`` that differ in 1
    to ``max_bits`` bits, ``src < dst``, each pair once. ``max_bits`` must be below 8: that many
    errors leave ``8 - max_bits`` bytes whole."""
    postings, min_lists = _postings(fingerprints, max_bits, fp)
    a = postings.withColumnRenamed("fp", "src")
    b = postings.withColumnRenamed("fp", "dst")
    return _verified(a.join(b, ["list", "bytes"]).where("src < dst"), min_lists, max_bits)


def _meeting_links(values: DataFrame, max_bits: int) -> DataFrame:
    """Links between the values ``fp`` that differ in at most ``max_bits`` bits, an even number.

    Two values are that close exactly if flipping up to half as many bits of each can lead to the same
    place. All values that meet in a place are close to each other, so one link for each is enough."""
    flips = [sum(1 << b for b in c) for n in range(max_bits // 2 + 1) for c in combinations(range(64), n)]
    signed = np.array(flips, np.uint64).view(np.int64)
    places = values.select("fp", F.explode(F.lit(signed)).alias("flip")).select(
        "fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("place"))
    least = F.min("fp").over(Window.partitionBy("place"))
    return places.select(least.alias("src"), F.col("fp").alias("dst")).where("src < dst").distinct()


def fingerprint_links(fingerprints: DataFrame, max_bits: int, fp: str = "fp") -> DataFrame:
    """``(src, dst)``: pairs of :func:`close_fingerprints` that connect the same values as all of them.

    With 2 or 4 bits their number grows with the values, however many of them are close to each other;
    with other distances they are all pairs."""
    if max_bits not in (2, 4):
        return close_fingerprints(fingerprints, max_bits, fp)
    postings, min_lists = _postings(fingerprints, max_bits, fp)
    one_list = Window.partitionBy("list", "bytes")
    lists = saved(postings.withColumn("n", F.count("*").over(one_list)).where("n > 1"), "lists")
    following = one_list.orderBy("fp").rowsBetween(1, SHORT_LIST - 1)
    short = (lists.where(F.col("n") <= SHORT_LIST).withColumn("others", F.collect_list("fp").over(following))
             .select(F.col("fp").alias("src"), F.explode("others").alias("dst")))
    crowded = lists.where(F.col("n") > SHORT_LIST).select("fp").distinct()
    return _verified(short, min_lists, max_bits).unionByName(_meeting_links(crowded, max_bits))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, max_bits: int = 4,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    Rows are linked when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest document id that links lead to. Null ids are never the
    smallest; a group of null ids alone has a null ``component_id``. Other columns of ``docs``
    are ignored, and repeated rows are answered one by one."""
    rows = saved(docs.select(F.col(doc_id).alias("doc_id"),
                             simhash(F.col(text), shingle_words).alias("fp")), "fingerprints")
    groups = saved(rows.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "groups")
    linked = connected_components(fingerprint_links(groups, max_bits))
    members = groups.join(linked.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("component"))
    least = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = members.join(least, "component").select("fp", "component_id")
    return rows.join(named, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame, shingle_words: int = 5, max_bits: int = 4) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates, with all its columns: that of the
    smallest ``doc_id``. Rows without an id take part, and stay only where no other row can."""
    keyed = docs.withColumn("_key", row_key())
    groups = near_duplicates(keyed, shingle_words, max_bits, doc_id="_key")
    first = groups.where(F.col("doc_id") == F.col("component_id")).select(
        F.col("doc_id").alias("_key")).distinct()
    repeats = Window.partitionBy("_key").orderBy("_key")
    return (keyed.join(first.hint("merge"), "_key", "left_semi")
            .withColumn("_repeat", F.row_number().over(repeats)).where("_repeat = 1")
            .drop("_key", "_repeat"))


def document_groups(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table: 4-word shingles, 4 bits."""
    return near_duplicates(read_table(spark, base, "documents"), shingle_words=4, max_bits=4)
