"""Parsing of raw text fields: decimal ids, key~value log lines, integers with defaults."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

UNIT_SEP = "\u001f"

_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"


def is_decimal_text(c: Column) -> Column:
    """True when the text is a plain decimal number such as ``100080302`` or ``100080302.0``."""
    return F.coalesce(c.rlike(_DECIMAL), F.lit(False))


def decimal_to_bigint(c: Column) -> Column:
    """Decimal text truncated toward zero to bigint (``'100080302.0'`` -> 100080302); else null.

    Works on the digits, so large ids never pass through a double.
    """
    return F.when(is_decimal_text(c), F.regexp_extract(c, r"^(-?[0-9]+)", 1).try_cast("bigint"))


def int_or_default(c: Column, default: int = -999) -> Column:
    """Integer value of a digit text; ``default`` when empty or not a number.

    Only texts shaped like an integer are cast: a failed cast is costly, and in raw logs
    most values of such a field are often empty.
    """
    t = F.trim(c)
    return F.coalesce(F.when(t.rlike(r"^[+-]?[0-9]{1,10}$"), t.try_cast("int")), F.lit(default))


def kv_value(line: Column, key: str, sep: str = UNIT_SEP) -> Column:
    """Value of ``key`` in a line of ``k~v`` tokens joined by ``sep``.

    A token splits at its first ``~``; keys compare case-insensitively; tokens with an empty
    key or value do not count; the last remaining occurrence of the key wins; ``''`` when absent.
    One regular expression per key keeps this inside generated code (no arrays are built).
    """
    s = re.escape(sep)
    pattern = rf"(?s)^.*(?:^|{s})(?i:{re.escape(key)})~([^{s}]+)"
    return F.regexp_extract(line, pattern, 1)


APP_CONFIG_SCHEMA = "pname string, title string, cate_name string, tags array<string>"


def app_config_line(config_json: Column) -> Column:
    """'pkg~title~category~tag:tag' of an app configuration JSON object; null when the
    package name is missing or empty, or when there are neither tags nor a category."""
    c = F.from_json(config_json, APP_CONFIG_SCHEMA)
    tags = F.coalesce(c["tags"], F.array().cast("array<string>"))
    line = F.concat_ws("~", c["pname"], F.coalesce(c["title"], F.lit("")),
                       F.coalesce(c["cate_name"], F.lit("")), F.array_join(tags, ":"))
    incomplete = (F.coalesce(c["pname"], F.lit("")) == "") | (
        (F.size(tags) == 0) & c["cate_name"].isNull())
    return F.when(~incomplete, line)


def json_get(c: Column, path: str) -> Column:
    """Value at a JSON path (e.g. '$.a.b') of a JSON text, as text; null when absent or the
    text is not JSON."""
    return F.get_json_object(c, path)
