"""IPv4 text checks: validity, integer value, public or private."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_IPV4 = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\z"


def _octet(c: Column, i: int) -> Column:
    """Octet ``i`` of a dotted-quad text; null when the text is not shaped like one (only
    matching texts are cast, since failed casts are costly)."""
    return F.when(c.rlike(_IPV4), F.regexp_extract(c, _IPV4, i).try_cast("int"))


def is_ip(c: Column) -> Column:
    """Whole text is four dot-separated decimal numbers of 1-3 digits, each 0..255."""
    shape = F.coalesce(c.rlike(_IPV4), F.lit(False))
    in_range = F.lit(True)
    for i in range(1, 5):
        in_range = in_range & (_octet(c, i) <= 255)
    return shape & F.coalesce(in_range, F.lit(False))


def ip_to_long(c: Column) -> Column:
    """a*2^24 + b*2^16 + c*2^8 + d for a valid address, else 0."""
    value = (_octet(c, 1).cast("bigint") * 16777216 + _octet(c, 2).cast("bigint") * 65536
             + _octet(c, 3).cast("bigint") * 256 + _octet(c, 4).cast("bigint"))
    return F.when(is_ip(c), value).otherwise(F.lit(0).cast("bigint"))


def is_public_ip(c: Column) -> Column:
    """Valid address outside 10.0.0.0/8, 172.16.0.0/12 and 192.168.0.0/16; false otherwise."""
    a, b = _octet(c, 1), _octet(c, 2)
    private = (a == 10) | ((a == 172) & b.between(16, 31)) | ((a == 192) & (b == 168))
    return is_ip(c) & ~F.coalesce(private, F.lit(False))
