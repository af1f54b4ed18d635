"""A versioned wide-column cell table as plain DataFrame operators.

Cell schema: ``rowkey string, family string, qualifier string, version timestamp, value string``.
Every write is a cell row; the current value of a cell is its latest version (equal versions
take the greatest value text), so writing the same batch twice changes nothing. The table is
stored sorted by rowkey and partitioned by family, which lets Parquet statistics skip row
groups for key ranges and families.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELL_COLUMNS = ["rowkey", "family", "qualifier", "version", "value"]
CELL_SCHEMA = "rowkey string, family string, qualifier string, version timestamp, value string"


def cells_from_columns(df: DataFrame, rowkey: Column, family: str, columns: dict[str, Column],
                       version: Column) -> DataFrame:
    """One cell per (row, column) whose value is not null: ``columns`` maps qualifier -> value."""
    entries = F.array(*[F.struct(F.lit(q).alias("qualifier"), v.cast("string").alias("value"))
                        for q, v in columns.items()])
    return (df.select(rowkey.cast("string").alias("rowkey"), version.alias("version"),
                      F.explode(entries).alias("c"))
            .where(F.col("c.value").isNotNull())
            .select("rowkey", F.lit(family).alias("family"), F.col("c.qualifier").alias("qualifier"),
                    "version", F.col("c.value").alias("value")))


def current_cells(cells: DataFrame) -> DataFrame:
    """The current version of every cell: latest version, equal versions take the greatest value.

    A max over a struct is a partially aggregated reduction, so a row key with very many
    writes is combined map-side instead of landing whole in one task.
    """
    return (cells.groupBy("rowkey", "family", "qualifier")
            .agg(F.max(F.struct("version", "value")).alias("c"))
            .select("rowkey", "family", "qualifier", "c.version", "c.value"))


def upsert_cells(table: DataFrame | None, writes: DataFrame) -> DataFrame:
    """Cell table after applying ``writes`` to ``table`` (current cells only)."""
    merged = writes.select(*CELL_COLUMNS) if table is None else \
        table.select(*CELL_COLUMNS).unionByName(writes.select(*CELL_COLUMNS))
    return current_cells(merged)


def write_cells(cells: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store cells partitioned by family, range-partitioned and sorted by rowkey, so each file
    covers a narrow key range (row-group statistics skip the rest) and no family, however
    large, is written by a single task."""
    (cells.repartitionByRange("family", "rowkey").sortWithinPartitions("family", "rowkey", "qualifier")
     .write.mode(mode).partitionBy("family").parquet(path))


def read_cells(spark, path: str) -> DataFrame:
    return spark.read.schema(CELL_SCHEMA).parquet(path).select(*CELL_COLUMNS)


def cells_to_rows(cells: DataFrame) -> DataFrame:
    """One row per rowkey with a map 'family:qualifier' -> value of its current cells."""
    return (current_cells(cells).groupBy("rowkey")
            .agg(F.map_from_entries(F.collect_list(F.struct(
                F.concat_ws(":", "family", "qualifier"), F.col("value")))).alias("cells")))


def pivot_cells(cells: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """One row per rowkey, one string column per (family, qualifier), null when absent.

    Conditional aggregation over the known column list: one pass, no extra job to discover
    pivot values.
    """
    cur = current_cells(cells)
    return cur.groupBy("rowkey").agg(*[
        F.max(F.when((F.col("family") == f) & (F.col("qualifier") == q), F.col("value"))).alias(q)
        for f, q in columns])


def multi_get(cells: DataFrame, requests: DataFrame, key: str = "rowkey") -> DataFrame:
    """Current cells of every requested key; repeated requests return their cells repeatedly.

    Requests are first counted per key and one of 1024 random parts (combined map-side), so a key
    requested millions of times costs few join rows; each matched cell is then repeated ``n`` times
    for each part, in different tasks if need be.
    """
    part = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(1024)).alias("part")
    wanted = (requests.select(F.col(key).cast("string").alias("rowkey"), part)
              .groupBy("rowkey", "part").agg(F.count("*").alias("n")))
    return (current_cells(cells).join(wanted, "rowkey")
            .select(*CELL_COLUMNS, F.explode(F.sequence(F.lit(1), F.col("n"))).alias("_copy"))
            .drop("_copy"))


def scan_value_eq(cells: DataFrame, family: str, qualifier: str, value: str) -> DataFrame:
    """All current cells of the rows whose current (family, qualifier) cell equals ``value``;
    rows lacking that cell are skipped; families are kept as stored."""
    cur = current_cells(cells)
    hits = cur.where((F.col("family") == family) & (F.col("qualifier") == qualifier)
                     & (F.col("value") == value)).select("rowkey")
    return cur.join(hits, "rowkey", "left_semi")


def column_filter(spec: str, sep: str = ",") -> Column:
    """Predicate on (family, qualifier) from a column list such as 'cf:attr*, cm:has_bad'.

    Entry forms: 'f:' or 'f:*' whole family; 'f:q' exact; 'f:p*' qualifier prefix;
    'f:a*b' (a star inside) qualifier fully matching a, anything, b. Entries are OR-ed, so a
    whole-family entry and a prefix entry of the same family give their union.
    """
    pred = F.lit(False)
    for raw in spec.split(sep):
        entry = raw.strip()
        if not entry:
            continue
        family, _, qual = entry.partition(":")
        fam = F.col("family") == family.strip()
        qual = qual.strip()
        if qual in ("", "*"):
            cond = fam
        elif "*" not in qual:
            cond = fam & (F.col("qualifier") == qual)
        elif qual.endswith("*") and "*" not in qual[:-1]:
            cond = fam & F.col("qualifier").startswith(qual[:-1])
        else:
            pattern = "^" + ".*".join(re.escape(p) for p in qual.split("*")) + r"\z"
            cond = fam & F.col("qualifier").rlike(pattern)
        pred = pred | cond
    return pred


def scan(cells: DataFrame, columns: str | None = None, start: str | None = None,
         stop: str | None = None, row_pattern: str | None = None, min_version=None,
         max_version=None, family: str | None = None, qualifiers: tuple[str, str] | None = None,
         row_after: str | None = None, row_until: str | None = None,
         version_at=None) -> DataFrame:
    """Current cells filtered by any combination of:

    - ``columns``: a column list (see :func:`column_filter`);
    - ``start`` <= rowkey < ``stop``; rowkey > ``row_after``; rowkey <= ``row_until``;
    - ``row_pattern``: a regular expression found anywhere in the rowkey;
    - ``family`` and an inclusive qualifier range ``qualifiers=(first, last)``;
    - ``min_version`` <= version < ``max_version``, or version equal to ``version_at``.

    All conditions are plain column predicates, so on a stored cell table they reach the
    Parquet scan (family is the partition column, rowkey the sort order).
    """
    cur = current_cells(cells)
    cond = F.lit(True)
    if columns:
        cond = cond & column_filter(columns)
    if start is not None:
        cond = cond & (F.col("rowkey") >= start)
    if stop is not None:
        cond = cond & (F.col("rowkey") < stop)
    if row_after is not None:
        cond = cond & (F.col("rowkey") > row_after)
    if row_until is not None:
        cond = cond & (F.col("rowkey") <= row_until)
    if row_pattern:
        cond = cond & F.col("rowkey").rlike(row_pattern)
    if family is not None:
        cond = cond & (F.col("family") == family)
    if qualifiers is not None:
        cond = cond & F.col("qualifier").between(qualifiers[0], qualifiers[1])
    if min_version is not None:
        cond = cond & (F.col("version") >= F.lit(min_version).cast("timestamp"))
    if max_version is not None:
        cond = cond & (F.col("version") < F.lit(max_version).cast("timestamp"))
    if version_at is not None:
        cond = cond & (F.col("version") == F.lit(version_at).cast("timestamp"))
    return cur.where(cond)


def get_row(cells: DataFrame, rowkey: str) -> DataFrame:
    """One row with the current cells of ``rowkey`` as a 'family:qualifier' -> value map, empty if
    the table has none."""
    found = cells_to_rows(cells.where(F.col("rowkey") == rowkey))
    wanted = cells.sparkSession.range(1).select(F.lit(rowkey).alias("rowkey"))
    return wanted.join(found, "rowkey", "left").select("rowkey", F.coalesce(
        "cells", F.create_map().cast("map<string,string>")).alias("cells"))


def delete_cells(cells: DataFrame, rows: DataFrame | None = None,
                 columns: DataFrame | None = None) -> DataFrame:
    """All versions of ``cells`` without the listed rows (``rowkey``) and without the listed
    columns of listed rows (``rowkey, family, qualifier``); deletes remove every version."""
    kept = cells.select(*CELL_COLUMNS)
    if rows is not None:
        kept = kept.join(rows.select(F.col("rowkey").cast("string")).distinct(), "rowkey", "left_anti")
    if columns is not None:
        kept = kept.join(columns.select(F.col("rowkey").cast("string"), "family", "qualifier")
                         .distinct(), ["rowkey", "family", "qualifier"], "left_anti")
    return kept
