"""Token ids of a corpus as compact binary files, and the way back.

Ids are replaced by their rank in the corpus's own frequency order, so frequent ids need one
byte. A document's ranks are written as bytes of variable number, and their lengths apart, as
codes packed into control bytes; a reader looks up all lengths of a control byte at once.

A folder holds

- ``ids``: Parquet rows ``(rank, id)``;
- ``shards``: files ``part-N...`` whose documents, file after file, are in ascending order of
  document id. Each document is a header (HEADER: whether it has an id, the id, the number of
  tokens, the number of data bytes), its control bytes, its data bytes and one line break.
"""

from __future__ import annotations

import math
import struct
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplens.llm.common import saved
from shoplens.llm.tokens import crc32_of_ids, encoder, token_bytes, tokenizer_path
from shoplens.session import scratch_dir
from shoplens.sources.tables import read_table

HEADER = "<?qII"
END_ID = 2


@lru_cache
def length_table(code_bits: int) -> np.ndarray:
    """The value lengths that each of the 256 control bytes stands for: code c is c + 1 bytes."""
    codes = np.arange(256)[:, None] >> np.arange(0, 8, code_bits)
    return (codes & ((1 << code_bits) - 1)).astype(np.uint8) + 1


def encode_ranks(ranks: np.ndarray, code_bits: int) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned ``ranks`` below ``256 ** 2 ** code_bits``."""
    more = [np.flatnonzero(ranks >= 1 << (8 * k)) for k in range(1, 1 << code_bits)]
    codes = np.zeros(len(ranks), np.uint8)
    for has in more:
        codes[has] += 1
    bits = codes[:, None] >> np.arange(code_bits, dtype=np.uint8) & 1
    at = np.cumsum(codes, dtype=np.int64) - codes + np.arange(len(ranks))
    data = np.zeros(len(ranks) + int(codes.sum(dtype=np.int64)), np.uint8)
    data[at] = ranks & 255
    for k, has in enumerate(more, 1):
        data[at[has] + k] = ranks[has] >> (8 * k) & 255
    return np.packbits(bits, bitorder="little").tobytes(), data.tobytes()


def decode_ranks(control: np.ndarray, data: np.ndarray, n: int, code_bits: int) -> np.ndarray:
    """The ``n`` ranks of :func:`encode_ranks`."""
    size = length_table(code_bits)[control].reshape(-1)[:n]
    at = np.cumsum(size, dtype=np.int64) - size
    ranks = data[at].astype(np.uint32)
    for k in range(1, 1 << code_bits):
        has = np.flatnonzero(size > k)
        ranks[has] |= data[at[has] + k].astype(np.uint32) << np.uint32(8 * k)
    return ranks


def _code_bits(vocabulary: int) -> int:
    """One bit tells lengths of one and two bytes, two bits up to four."""
    return 1 if vocabulary <= 1 << 16 else 2


def _joined(column: pa.Array, dtype: np.dtype):
    """The ids of a binary column without nulls, many rows at a time."""
    if len(column):
        ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset:][:len(column) + 1]
        if ends[-1] > ends[0]:
            yield np.frombuffer(column.buffers()[2], dtype, (ends[-1] - ends[0]) // dtype.itemsize,
                                ends[0])


def id_frequencies(ids: DataFrame, dtype: np.dtype, vocabulary: int) -> np.ndarray:
    """How often each id occurs in the binary column ``ids``. Each task adds up its own rows;
    what reaches the driver is one number for each id of the vocabulary."""

    def count(batches):
        total = np.zeros(vocabulary, np.int64)
        for batch in batches:
            for ids in _joined(batch.column(0), dtype):
                total += np.bincount(ids, minlength=vocabulary)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    counts = np.zeros(vocabulary, np.int64)
    for row in ids.mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(
            F.sum("n").alias("n")).toLocalIterator():
        counts[row.id] = row.n
    return counts


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID,
                      tokens_per_file: int = 1 << 23, doc_id: str = "doc_id",
                      text: str = "text") -> None:
    """Write the ids of every text of ``docs``, each followed by ``end_id``, to folder ``path``.

    A null text is an empty one. Documents without an id come first; repeated rows are written
    one by one. ``tokens_per_file`` sets the number of files, not the cut between them."""
    spark = docs.sparkSession
    enc = encoder(tokenizer)
    dtype, vocabulary = enc.dtype, enc.tokenizer.get_vocab_size(with_added_tokens=True)
    code_bits = _code_bits(vocabulary)
    ids = saved(docs.select(F.col(doc_id).cast("bigint").alias("doc_id"),
                            token_bytes(F.col(text), tokenizer, end_id).alias("ids")), "token-ids")
    counts = id_frequencies(ids.select("ids"), dtype, vocabulary)
    by_rank = np.argsort(-counts, kind="stable")
    rank_of = np.empty(vocabulary, np.uint32)
    rank_of[by_rank] = np.arange(vocabulary)
    spark.createDataFrame([(r, int(i)) for r, i in enumerate(by_rank)], "rank int, id int") \
        .coalesce(1).write.parquet(f"{path}/ids")

    @F.arrow_udf("binary")
    def record(doc_ids: pa.Array, texts: pa.Array) -> pa.Array:
        out = []
        for i, t in zip(doc_ids.to_pylist(), texts):
            ranks = rank_of[np.frombuffer(t.as_buffer(), dtype)]
            control, data = encode_ranks(ranks, code_bits)
            out.append(struct.pack(HEADER, i is not None, i or 0, len(ranks), len(data)) + control + data)
        return pa.array(out, pa.binary())

    files = max(1, math.ceil(counts.sum() / tokens_per_file))
    (ids.select("doc_id", record("doc_id", "ids").alias("record"))
     .repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id", "record")
     .select(F.col("record").cast("string").alias("value"))  # bytes as they are
     .write.text(f"{path}/shards", lineSep="\n"))


def documents_of(shard: bytes, id_of: np.ndarray):
    """``(doc_id, ids)`` of each document of one file, ids as an array; ``id_of`` by rank."""
    code_bits = _code_bits(len(id_of))
    raw, at = np.frombuffer(shard, np.uint8), 0
    while at < len(shard):
        has_id, doc_id, n, n_data = struct.unpack_from(HEADER, shard, at)
        control = at + struct.calcsize(HEADER)
        data = control + -(-n * code_bits // 8)
        yield doc_id if has_id else None, id_of[
            decode_ranks(raw[control:data], raw[data:data + n_data], n, code_bits)]
        at = data + n_data + 1


def read_token_files(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """One row for each document of the files in ``path``: ``doc_id``, ``start`` (the number of
    ids of all documents before it), ``n_tokens``, ``ids_crc32`` (of its ids as little-endian
    unsigned 32-bit integers) and, if asked for, the ``ids`` themselves."""
    id_of = np.zeros(spark.read.parquet(f"{path}/ids").count(), np.uint32)
    for row in spark.read.parquet(f"{path}/ids").toLocalIterator():
        id_of[row.rank] = row.id
    kinds = {"file": pa.int64(), "doc_id": pa.int64(), "start": pa.int64(),
             "n_tokens": pa.int64(), "ids_crc32": pa.int64()}
    kinds |= {"ids": pa.list_(pa.int64())} if with_ids else {}

    def decode(batches):
        for batch in batches:
            for file, shard in zip(batch.column(0).to_pylist(), batch.column(1)):
                start, rows = 0, []
                for doc_id, ids in documents_of(shard.as_py(), id_of):
                    rows.append((file, doc_id, start, len(ids), crc32_of_ids(ids))
                                + ((ids.tolist(),) if with_ids else ()))
                    start += len(ids)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), kinds.values())], list(kinds))

    files = spark.read.format("binaryFile").load(f"{path}/shards/part-*").select(
        F.regexp_extract("path", r"part-(\d+)", 1).cast("bigint").alias("file"), "content")
    schema = "file bigint, doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    rows = saved(files.mapInArrow(decode, schema + ", ids array<bigint>" * with_ids), "documents")
    sizes = rows.groupBy("file").agg(F.sum("n_tokens").alias("size"))
    before = sizes.select("file", (F.sum("size").over(Window.orderBy("file"))
                                   - F.col("size")).alias("before"))
    return rows.join(before, "file").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"),
        *[c for c in rows.columns if c not in ("file", "doc_id", "start")])


def token_corpus(spark: SparkSession, base: str) -> DataFrame:
    """Write the whole ``documents`` table as token files and describe it from what they hold."""
    path = scratch_dir(spark, "token-files")
    write_token_files(read_table(spark, base, "documents"), path, tokenizer_path())
    return read_token_files(spark, path)
