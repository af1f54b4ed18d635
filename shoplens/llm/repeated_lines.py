"""Removes lines that other documents hold as well: menus, notices, boilerplate.

A line stays in the first document that holds it. Two Bloom filters over line hashes, one for lines
seen once and one for lines seen twice, tell which lines may repeat; only those are shuffled, to be
compared as texts. A filter has a bounded size: if there are more lines than it was made for, more
single lines are compared in vain, but the result is the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.common import row_key, saved
from shoplens.sources.tables import read_table

BLANK = " \t\n\x0b\x0c\r"
#: Bits of a filter for each line, and bytes of the pieces in which filters move.
BITS_PER_LINE, PIECE = 16, 1 << 16


def line_keys(texts: pa.Array, min_chars: int) -> tuple[np.ndarray, pa.Array]:
    """The distinct lines of every text in the form in which they are compared: trimmed, A-Z in
    lower case, at least ``min_chars`` long. Returns each one's row number, and the lines."""
    lists = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    lines = pc.ascii_lower(pc.utf8_trim(lists.flatten(), characters=BLANK))
    table = pa.table({"row": pc.list_parent_indices(lists), "line": lines})
    table = table.filter(pc.greater_equal(pc.utf8_length(table["line"]), min_chars))
    table = table.group_by(["row", "line"], use_threads=False).aggregate([])
    return table["row"].to_numpy(), table["line"].combine_chunks()


def _hashes(lines: pa.Array) -> np.ndarray:
    raw = lines.cast(pa.binary()).to_pylist()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(raw))


class BloomFilter:
    """A set of 64-bit hashes in ``2 ** power`` bits, two for each hash: no member is missed, and few
    others are taken for one."""

    def __init__(self, power: int, data: np.ndarray | None = None):
        self.mask = np.uint64((1 << power) - 1)
        self.data = np.zeros(1 << (power - 3), np.uint8) if data is None else data

    def _places(self, hashes: np.ndarray):
        for part in (hashes, hashes >> np.uint64(32)):
            place = part & self.mask
            yield (place >> np.uint64(3)).astype(np.int64), np.uint8(1) << (place & np.uint64(7)).astype(np.uint8)

    def add(self, hashes: np.ndarray) -> None:
        for byte, bit in self._places(hashes):
            np.bitwise_or.at(self.data, byte, bit)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        first, second = ((self.data[byte] & bit) > 0 for byte, bit in self._places(hashes))
        return first & second


def seen_twice(texts: DataFrame, power: int, min_chars: int) -> BloomFilter:
    """A filter of the lines that at least two rows of the one column ``texts`` hold.

    Every task fills two filters of its own, for lines seen once and for those seen again. Pieces of
    them are united by place: what was seen once here and once there has been seen twice."""

    def fill(batches):
        once, twice = BloomFilter(power), BloomFilter(power)
        for batch in batches:
            hashes, count = np.unique(_hashes(line_keys(batch.column(0), min_chars)[1]), return_counts=True)
            twice.add(hashes[(count > 1) | once.holds(hashes)])
            once.add(hashes)
        for place in range(0, len(once.data), PIECE):
            bits = [x.data[place:place + PIECE] for x in (once, twice)]
            if bits[0].any():
                yield pa.RecordBatch.from_pylist([{"place": place} | {
                    k: pa.compress(b, "lz4", asbytes=True) for k, b in zip(("once", "twice"), bits)}])

    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, once, twice = None, 0, 0
        for batch in batches:
            for row in batch.to_pylist():
                place, size = row["place"], min(PIECE, 1 << (power - 3))
                one, two = (np.frombuffer(pa.decompress(row[k], size, "lz4"), np.uint8)
                            for k in ("once", "twice"))
                twice, once = twice | two | (once & one), once | one
        yield pa.RecordBatch.from_pylist([{"place": place, "twice": twice.tobytes()}])

    pieces = texts.mapInArrow(fill, "place bigint, once binary, twice binary")
    united = pieces.groupBy("place").applyInArrow(unite, "place bigint, twice binary")
    found = BloomFilter(power)
    for row in united.toLocalIterator():
        found.data[row.place:row.place + PIECE] = np.frombuffer(row.twice, np.uint8)
    return found


def suspected_lines(text: Column, found, min_chars: int) -> Column:
    """The distinct lines of ``text`` that the broadcast filter ``found`` holds."""

    @F.arrow_udf("array<string>")
    def suspects(texts: pa.Array) -> pa.Array:
        rows, lines = line_keys(texts, min_chars)
        held = found.value.holds(_hashes(lines))
        rows, lines = rows[held], lines.filter(pa.array(held))
        order = np.argsort(rows, kind="stable")
        ends = np.searchsorted(rows[order], np.arange(len(texts) + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), lines.take(pa.array(order)))

    return suspects(text)


def without_lines(text: Column, dropped: Column) -> Column:
    """``text`` without the lines whose compared form is in ``dropped``, and how many those were."""

    @F.arrow_udf("struct<text: string, n_lines: bigint, n_dropped: bigint>")
    def shorten(texts: pa.Array, lists: pa.Array) -> pa.Array:
        out = []
        for text, drop in zip(texts.to_pylist(), lists.to_pylist()):
            lines = kept = (text or "").split("\n")
            if drop:
                compared = pc.ascii_lower(pc.utf8_trim(pa.array(lines), characters=BLANK)).to_pylist()
                gone = set(drop)
                kept = [line for line, key in zip(lines, compared) if key not in gone]
            out.append({"text": "\n".join(kept), "n_lines": len(lines), "n_dropped": len(lines) - len(kept)})
        return pa.array(out, pa.struct([("text", pa.string()), ("n_lines", pa.int64()),
                                        ("n_dropped", pa.int64())]))

    return shorten(text, dropped)


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10, max_filter_mb: int = 64) -> DataFrame:
    """``(doc_id, text, n_lines, n_dropped)`` for every row of ``docs``: its text without the lines
    that stand in a document before it, in the order of ``doc_id``.

    Lines are compared without white space at their ends, A-Z as a-z; those under ``min_chars``
    characters always stay, and so do repeats within the first document. A null or empty text is one
    empty line. Rows of equal id and text are one document; those without an id come last, ordered
    by a hash of their text. Other columns of ``docs`` are ignored."""
    keyed = docs.select(row_key().alias("key"), "doc_id", "text")
    n_lines = docs.select(F.sum(F.length("text") - F.length(F.replace("text", F.lit("\n"))) + 1)).first()[0]
    power = max(20, min((BITS_PER_LINE * (n_lines or 1)).bit_length(), max_filter_mb.bit_length() + 22))
    found = docs.sparkSession.sparkContext.broadcast(seen_twice(docs.select("text"), power, min_chars))
    suspects = saved(keyed.select("key", F.explode(suspected_lines(F.col("text"), found, min_chars))
                                  .alias("line")), "suspected-lines")
    repeated = suspects.groupBy("line").agg(F.min("key").alias("first"), F.max("key").alias("last"))
    # written first, so that Spark can split the rows of a very common line when joining them
    repeated = saved(repeated.where("first < last").select("line", "first"), "repeated-lines")
    dropped = suspects.join(repeated, "line").where("key > first").groupBy("key").agg(
        F.collect_set("line").alias("lines"))
    shorter = keyed.join(dropped, "key", "left").select(
        "doc_id", without_lines(F.col("text"), F.col("lines")).alias("left"))
    return shorter.select("doc_id", "left.text", "left.n_lines", "left.n_dropped")


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Per document of ``documents``: its lines, how many of them stand in an earlier document too,
    and a digest of the text without those."""
    kept = drop_repeated_lines(read_table(spark, base, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


DOCUMENTS_WITHOUT_REPEATS_SQL = """
with lines as (
  select doc_id, pos, line, translate(trim(line, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as key
  from (select doc_id, unnest(string_split(coalesce(text, ''), chr(10))) as line,
               generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) as pos from documents)),
marked as (select *, length(key) >= 10 and doc_id > min(doc_id) over (partition by key) as gone from lines)
select doc_id, count(*) as n_lines, count(*) filter (where gone) as n_dropped,
       sha256(coalesce(string_agg(line, chr(10) order by pos) filter (where not gone), '')) as kept_sha256
from marked group by doc_id
"""
