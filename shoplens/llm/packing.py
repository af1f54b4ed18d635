"""Packing documents into token sequences of fixed length, with a proof of how few suffice.

Texts longer than a sequence are cut; everything else stays whole. Pieces are dealt to
partitions, and each partition fills its sequences best-fit decreasing. Dual-feasible functions
give a lower bound on the number of sequences that its pieces need. Partitions above their bound
hand the pieces of their unfilled sequences to an exchange, where they meet the leftovers of
other partitions and are packed again, for as long as that saves sequences.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.common import saved
from shoplens.llm.tokens import crc32_of_ids, encoder, slices, tokenizer_path
from shoplens.sources.tables import read_table

PIECE_COLUMNS = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
PACKED_COLUMNS = PIECE_COLUMNS + ", sequence_id bigint, offset bigint, open boolean"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The pieces of every document, in PIECE_COLUMNS: its ids and ``end_id``, cut only if they
    exceed ``capacity``; then the first piece takes what full pieces leave over."""

    def cut(batches):
        enc = encoder(tokenizer)
        for batch in batches:
            rows, first = [], 0
            doc_ids = batch.column(0).to_pylist()
            for part in slices(batch.column(1)):
                for i, raw in zip(doc_ids[first:], enc.encode(part, end_id)):
                    ids = np.frombuffer(raw, enc.dtype)
                    bounds = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)] \
                        if len(ids) > capacity else [0, len(ids)]
                    rows += [(i, k, a, b - a, crc32_of_ids(ids[a:b]))
                             for k, (a, b) in enumerate(zip(bounds, bounds[1:]))]
                first += len(part)
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, kinds)],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col(doc_id).cast("bigint"), F.col(text)).mapInArrow(cut, PIECE_COLUMNS)


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """The bin and the offset of every size, and the number of bins. The largest go first, each
    into the fullest bin that still holds it."""
    bins, offsets = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = used = 0  # rooms: bit r is set if a bin has room r
    order = np.argsort(-sizes, kind="stable")
    for i, size in zip(order.tolist(), sizes[order].tolist()):
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            b = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, b, used = capacity, used, used + 1
        bins[i], offsets[i] = b, capacity - room
        if room > size:
            with_room[room - size].append(b)
            rooms |= 1 << (room - size)
    return bins, offsets, used


def bins_needed(counts: np.ndarray) -> float:
    """A lower bound on the bins that hold ``counts[s]`` items of each size s, the last size
    being the capacity: the largest total of two families of dual-feasible functions, for which
    items that fit a bin together never exceed 1."""
    capacity = len(counts) - 1
    sizes = np.arange(capacity + 1)
    best = float(counts @ sizes) / capacity
    for k in range(1, capacity // 2 + 1):
        # below k nothing, above capacity - k a whole bin
        kept = np.where(sizes > capacity - k, capacity, np.where(sizes < k, 0, sizes))
        best = max(best, float(counts @ kept) / capacity)
    for k in range(1, 101):
        # a size x of a whole number of (k+1)ths is itself, else the k-ths below (k+1)x
        whole = (k + 1) * sizes % capacity == 0
        best = max(best, float(counts @ np.where(whole, sizes / capacity,
                                                 (k + 1) * sizes // capacity / k)))
    return best


def _pack(pieces: DataFrame, capacity: int, partitions: int, turn: int) -> DataFrame:
    """Pack each of ``partitions`` random parts of ``pieces`` on its own; ``open`` marks pieces in
    unfilled sequences of a partition that has more sequences than its bound."""

    def pack(key: tuple[pa.Scalar, ...], part: pa.Table) -> pa.Table:
        sizes = part["length"].to_numpy()
        bins, offsets, used = best_fit_decreasing(sizes, capacity)
        gap = used > bins_needed(np.bincount(sizes, minlength=capacity + 1))
        fill = np.bincount(bins, sizes, minlength=used)
        first = (turn << 24) + key[0].as_py() << 32
        return (part.drop_columns("part").append_column("sequence_id", pa.array(first + bins))
                .append_column("offset", pa.array(offsets))
                .append_column("open", pa.array(gap & (fill[bins] < capacity))))

    dealt = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32", F.lit(turn)), F.lit(partitions))
    return (pieces.select("doc_id", "piece", "start", "length", "ids_crc32",
                          dealt.cast("bigint").alias("part"))
            .groupBy("part").applyInArrow(pack, PACKED_COLUMNS))


def pack_pieces(pieces: DataFrame, capacity: int, pieces_per_partition: int = 8192,
                max_turns: int = 6) -> DataFrame:
    """``pieces`` with ``sequence_id`` and the ``offset`` of each piece in its sequence.

    After each turn the pieces still open are dealt anew to partitions twice as large, so that
    leftovers meet; a turn that saves no sequence is discarded and ends the exchange."""
    settled, pool, size = [], saved(pieces, "pieces"), pieces_per_partition
    before = None
    for turn in range(max_turns):
        n = pool.count()
        if n == 0:
            break
        packed = saved(_pack(pool, capacity, -(-n // size), turn), "packed")
        now = packed.where("offset = 0").count()
        if before is not None and now >= before:
            break
        settled.append(packed.where("not open"))
        pool = packed.where("open")
        before = pool.where("offset = 0").count()
        size *= 2
    else:
        n = 1
    if n:
        settled.append(pool)
    out = settled[0] if settled else _pack(pool, capacity, 1, 0)
    for part in settled[1:]:
        out = out.unionByName(part)
    return out.drop("open")


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """The whole ``documents`` table packed into sequences of at most 1024 ids."""
    docs = read_table(spark, base, "documents")
    return pack_pieces(token_pieces(docs, tokenizer_path(), capacity=1024, end_id=2), 1024)
