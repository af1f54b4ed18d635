"""MD5-based codes: hex digest, 31-bit integer code, hex text round trip."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MD5_INT_MODULUS = 2147483647


def md5_hex(c: Column) -> Column:
    return F.md5(F.encode(c, "UTF-8"))


def md5_int(c: Column) -> Column:
    """First 10 hex digits of the MD5 of the UTF-8 text, as a number, modulo 2^31-1.

    Used as an order-free set fingerprint (summed) and as a reproducible split key.
    """
    return F.conv(F.substring(md5_hex(c), 1, 10), 16, 10).cast("bigint") % MD5_INT_MODULUS


def hex_encode(c: Column) -> Column:
    """Upper-case hex of the UTF-8 bytes."""
    return F.hex(F.encode(c, "UTF-8"))


def hex_decode(c: Column) -> Column:
    return F.decode(F.unhex(c), "UTF-8")


def hash_split(key: Column, train_pct: int = 70) -> Column:
    """'train' when md5_int(key) mod 100 < train_pct, else 'test'; stable for a given key."""
    return F.when(md5_int(key) % 100 < train_pct, F.lit("train")).otherwise(F.lit("test"))
