"""Display formatting of numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_decimal(x: Column, digits: int = 3, grouping: bool = True) -> Column:
    """At most ``digits`` fraction digits, half-even on the binary value, trailing zeros and
    a trailing point dropped, thousands grouped with commas when ``grouping``."""
    pattern = ("#,##0" if grouping else "0") + ("." + "#" * digits if digits else "")
    return F.call_function("format_number", x, F.lit(pattern))


def shortest_double_text(x: Column) -> Column:
    """Shortest decimal text that reads back to the same double, in plain notation (no
    exponent), with at least one fraction digit: 0.0001 -> '0.0001', 2.0 -> '2.0'."""
    d = x.cast("double")
    s = d.cast("string")
    # exponent forms are re-rendered from the exact decimal of the same shortest digits
    small = F.regexp_replace(d.cast("decimal(38,37)").cast("string"), "0+$", "")
    large = F.regexp_replace(d.cast("decimal(38,10)").cast("string"), "0+$", "")
    plain = F.when(~s.contains("E"), s).when(F.abs(d) < 1, small).otherwise(large)
    plain = F.when(plain.endswith("."), F.concat(plain, F.lit("0"))).otherwise(plain)
    return F.when(plain.rlike(r"^-?[0-9]+$"), F.concat(plain, F.lit(".0"))).otherwise(plain)
