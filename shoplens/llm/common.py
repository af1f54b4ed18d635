"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import scratch_dir

LOWER_ASCII = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared checkpoint directory and read it back.

    What follows starts from the written files, so a lost executor costs a re-read, not the
    work before it, and several readers share one computation."""
    path = scratch_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lower_ascii(column):
    """``column`` with A-Z in lower case and every other character as it is."""
    return F.translate(column, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def ascii_words(text):
    """The words of ``text`` in lower case: runs of ASCII letters and digits and of all
    characters beyond ASCII. A null text has none."""
    parts = F.split(lower_ascii(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.coalesce(F.array_remove(parts, ""), F.array().cast("array<string>"))


def row_key():
    """A key of a document's row that also holds where ids are missing or repeated: equal only for
    rows of the same id and text. Rows without an id come last in its order."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), F.coalesce("doc_id", F.lit(0))
                    .cast("bigint").alias("id"), F.xxhash64("text").alias("text"))
