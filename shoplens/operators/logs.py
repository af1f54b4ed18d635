"""Key~value log lines: start logs (one app start per line) and contact uploads.

A line is a list of ``key~value`` tokens joined by U+001F. A token splits at its first '~';
keys compare in lower case; tokens with an empty key or value do not count; the last usable
occurrence of a key wins. Values are read with one regular expression per key, which stays
inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions import clean_phone, is_phone, kv_value

# numeric keys of a start-log line
START_KEYS = {"uid": "101", "imei": "105", "channel": "107", "version": "108",
              "phone_type": "110", "imsi": "111", "caller": "115", "ip": "124", "ctm": "125"}


def phone_type(raw: Column) -> Column:
    """Model part of a phone type 'model|os': trimmed text before the first '|'."""
    return F.substring_index(F.trim(raw), "|", 1)


def parse_start_logs(logs: DataFrame) -> DataFrame:
    """One typed row per start-log line (keys absent -> '', ctm null when unparsable)."""
    line = F.col("line")
    v = {name: kv_value(line, key) for name, key in START_KEYS.items()}
    return logs.select(
        "dt", "ingest_time", "line",
        v["uid"].alias("uid"), v["imei"].alias("imei"), v["channel"].alias("channel"),
        v["version"].alias("version"), phone_type(v["phone_type"]).alias("phone_type"),
        v["imsi"].alias("imsi"), v["caller"].alias("caller"), v["ip"].alias("ip"),
        F.try_to_timestamp(v["ctm"], F.lit("yyyyMMddHHmmss")).alias("ctm"))


def latest_starts(parsed: DataFrame, min_uid_len: int = 15) -> DataFrame:
    """Per device uid (at least ``min_uid_len`` characters) the record with the greatest client
    time (null lowest), ties to the later ingest time, then the greater line text."""
    cols = ["ctm", "ingest_time", "line", "imei", "channel", "version", "phone_type", "imsi",
            "caller", "ip"]
    best = (parsed.where(F.length("uid") >= min_uid_len).groupBy("uid")
            .agg(F.max(F.struct(*cols)).alias("b")))
    return best.select("uid", *[F.col(f"b.{c}").alias(c) for c in cols])


# --- contact uploads ------------------------------------------------------------------------

def _no_variants() -> Column:
    return F.array().cast("array<variant>")


def _contact_entries(payload_variant: Column) -> Column:
    """array<struct<name, ifi>> of every nm entry: ifi is the JSON string value, null when the
    entry has no ifi or a non-string one (that entry alone is skipped later)."""
    infos = F.try_variant_get(payload_variant, "$.contactInfo", "array<map<string,variant>>")

    def entry(name: Column, n: Column) -> Column:
        raw = F.try_variant_get(n, "$.ifi", "variant")
        ifi = F.when(F.schema_of_variant(raw) == "STRING", F.try_variant_get(n, "$.ifi", "string"))
        return F.struct(name.alias("name"), ifi.alias("ifi"))

    def per_name(e: Column) -> Column:
        sis = F.coalesce(F.try_variant_get(e["value"], "$.sis", "array<variant>"), _no_variants())
        return F.flatten(F.transform(sis, lambda s: F.transform(
            F.coalesce(F.try_variant_get(s, "$.nm", "array<variant>"), _no_variants()),
            lambda n: entry(e["key"], n))))

    per_info = F.transform(F.coalesce(infos, F.array().cast("array<map<string,variant>>")),
                           lambda m: F.flatten(F.transform(F.map_entries(m), per_name)))
    return F.flatten(per_info)


def parse_contact_logs(logs: DataFrame) -> DataFrame:
    """Contact uploads with uid, channel (df), the raw payload, a validity flag and the list of
    (name, raw ifi, cleaned phone) entries. Row-local: no shuffle.

    A phone book may repeat a name; the session is set to accept that, and the last entry counts."""
    logs.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    line = F.col("line")
    payload = kv_value(line, "flumedesds")
    parsed = F.try_parse_json(payload)
    return (logs.select("dt", "line", kv_value(line, "uid").alias("uid"),
                        kv_value(line, "df").alias("channel"), payload.alias("payload"),
                        parsed.alias("_json"))
            .select("dt", "line", "uid", "channel", "payload",
                    F.col("_json").isNotNull().alias("valid_json"),
                    F.transform(_contact_entries(F.col("_json")),
                                lambda e: F.struct(e["name"].alias("name"), e["ifi"].alias("ifi"),
                                                   clean_phone(e["ifi"]).alias("phone")))
                    .alias("entries")))


def contact_number_sets(parsed: DataFrame) -> DataFrame:
    """Normal (11 or 13 digits) and exceptional (other non-empty) cleaned number sets of each
    readable upload with a uid; sets sorted and distinct, computed inside the row."""
    phones = F.col("entries.phone")
    normal = F.array_sort(F.array_distinct(F.filter(phones, lambda p: is_phone(p))))
    other = F.array_sort(F.array_distinct(F.filter(
        phones, lambda p: p.isNotNull() & (p != "") & ~is_phone(p))))
    return (parsed.where((F.col("uid") != "") & F.col("valid_json"))
            .select("uid", "channel", "dt", "line", normal.alias("normal"),
                    other.alias("exceptional")))


def best_contact_sets(sets: DataFrame) -> DataFrame:
    """Per uid, the upload with the most normal numbers; ties to the later dt, then the
    greater line. A map-side-combined max over a struct."""
    best = sets.groupBy("uid").agg(F.max(F.struct(
        F.size("normal").alias("k"), "dt", "line", "normal", "exceptional")).alias("b"))
    return best.select("uid", F.col("b.normal").alias("normal"),
                       F.col("b.exceptional").alias("exceptional"))
