"""Device and fraud jobs: start-log parsing, identity collisions, app-set fingerprints,
contact uploads, contact-overlap pairs and clusters, nested device profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions import clean_phone, count_ones, is_ip, is_phone, ip_to_long, is_public_ip, md5_int
from shoplens.operators.components import dbscan
from shoplens.operators.logs import (best_contact_sets, contact_number_sets,
                                     latest_starts, parse_contact_logs, parse_start_logs)
from shoplens.operators.relational import dense_index, shared_value_groups
from shoplens.operators.similarity import jaccard_pairs, jaccard_pairs_approx
from shoplens.plans.outputs import run_dir, sub, write_parquet
from shoplens.sources.tables import read_table

# --- SQL fragments (DuckDB): value of a key in a U+001F-joined key~value line -------------


def kv_sql(key: str, line: str = "line") -> str:
    tokens = f"string_split({line}, chr(31))"
    usable = (f"list_filter({tokens}, lambda t: instr(t, '~') > 1 and length(t) > instr(t, '~') "
              f"and lower(substr(t, 1, instr(t, '~') - 1)) = '{key}')")
    return f"coalesce(list_transform({usable}, lambda t: substr(t, instr(t, '~') + 1))[-1], '')"


START_PARSED_SQL = f"""
select dt, ingest_time, line, {kv_sql('101')} as uid, {kv_sql('105')} as imei,
       {kv_sql('107')} as channel, {kv_sql('108')} as version,
       split_part(trim({kv_sql('110')}), '|', 1) as phone_type, {kv_sql('111')} as imsi,
       {kv_sql('115')} as caller, {kv_sql('124')} as ip,
       try_strptime({kv_sql('125')}, '%Y%m%d%H%M%S') as ctm
from start_logs
"""
PHONE_JUNK_SQL = "'[\\s\\x{a0}\\x{3000}\\x{2000}-\\x{200a}\\x{202f}\\x{205f}\\x{1680}+\\-~,'']'"


def clean_phone_sql(c: str) -> str:
    return f"regexp_replace(trim({c}), {PHONE_JUNK_SQL}, '', 'g')"


def is_phone_sql(c: str) -> str:
    return f"regexp_full_match({c}, '[0-9]{{11}}|[0-9]{{13}}')"


# --- start logs -------------------------------------------------------------------------------

def start_log_parse(spark: SparkSession, base: str) -> DataFrame:
    """Typed columns of every start-log line (one row per line, repeats kept)."""
    return parse_start_logs(read_table(spark, base, "start_logs")).select(
        "dt", "ingest_time", "uid", "imei", "channel", "version", "phone_type", "imsi", "caller",
        "ip", "ctm")


START_LOG_PARSE_SQL = f"""
select dt, ingest_time, uid, imei, channel, version, phone_type, imsi, caller, ip, ctm
from ({START_PARSED_SQL})
"""


def latest_device_start(spark: SparkSession, base: str) -> DataFrame:
    """Per device uid (15+ characters) its start record with the latest client time."""
    latest = latest_starts(parse_start_logs(read_table(spark, base, "start_logs")))
    return latest.select("uid", "ctm", "imei", "channel", "version", "phone_type", "imsi",
                         "caller", "ip")


LATEST_DEVICE_START_SQL = f"""
select uid, arg_max(ctm, k) as ctm, arg_max(imei, k) as imei, arg_max(channel, k) as channel,
       arg_max(version, k) as version, arg_max(phone_type, k) as phone_type,
       arg_max(imsi, k) as imsi, arg_max(caller, k) as caller, arg_max(ip, k) as ip
from (select *, struct_pack(c := coalesce(epoch_ms(ctm), -9223372036854775807), t := ingest_time,
                            l := line) as k
      from ({START_PARSED_SQL}) where length(uid) >= 15)
group by uid
"""


def ip_classify(spark: SparkSession, base: str) -> DataFrame:
    """Per distinct IP text of the start logs: validity, integer value, public or private,
    and the number of lines carrying it."""
    p = parse_start_logs(read_table(spark, base, "start_logs"))
    ips = p.groupBy("ip").agg(F.count("*").alias("n"))
    return ips.select("ip", is_ip(F.col("ip")).alias("is_ip"), ip_to_long(F.col("ip")).alias("ip_long"),
                      is_public_ip(F.col("ip")).alias("is_public"), "n")


_OCT = "try_cast(regexp_extract(ip, '^([0-9]{1,3})\\.([0-9]{1,3})\\.([0-9]{1,3})\\.([0-9]{1,3})$', %d) as int)"
_VALID_IP_SQL = ("(regexp_full_match(ip, '[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}') and "
                 + " and ".join(f"{_OCT % i} <= 255" for i in range(1, 5)) + ")")
_PRIVATE_IP_SQL = (f"({_OCT % 1} = 10 or ({_OCT % 1} = 172 and {_OCT % 2} between 16 and 31) "
                   f"or ({_OCT % 1} = 192 and {_OCT % 2} = 168))")
PUBLIC_IP_SQL = f"coalesce({_VALID_IP_SQL} and not {_PRIVATE_IP_SQL}, false)"
IP_CLASSIFY_SQL = f"""
select ip, coalesce({_VALID_IP_SQL}, false) as is_ip,
       case when coalesce({_VALID_IP_SQL}, false) then cast({_OCT % 1} as bigint) * 16777216
            + {_OCT % 2} * 65536 + {_OCT % 3} * 256 + {_OCT % 4} else 0 end as ip_long,
       {PUBLIC_IP_SQL} as is_public, n
from (select ip, count(*) as n from ({START_PARSED_SQL}) group by ip)
"""


def phone_clean(spark: SparkSession, base: str) -> DataFrame:
    """Per distinct non-empty caller text: cleaned number, phone check, lines carrying it."""
    p = parse_start_logs(read_table(spark, base, "start_logs")).where(F.col("caller") != "")
    c = p.groupBy("caller").agg(F.count("*").alias("n"))
    cleaned = clean_phone(F.col("caller"))
    return c.select("caller", cleaned.alias("cleaned"), is_phone(cleaned).alias("is_phone"), "n")


PHONE_CLEAN_SQL = f"""
select caller, {clean_phone_sql('caller')} as cleaned,
       {is_phone_sql(clean_phone_sql('caller'))} as is_phone, n
from (select caller, count(*) as n from ({START_PARSED_SQL}) where caller <> '' group by caller)
"""


# --- new devices and shared identities ---------------------------------------------------

def new_devices(signups: DataFrame, biz: str | None = "kbime",
                channels: list[str] | None = None) -> DataFrame:
    """Distinct (uid, channel) of sign-ups with a uid, of product line ``biz`` (any case) and,
    when given, a channel in ``channels``."""
    cond = F.col("uid") != ""
    if biz is not None:
        cond = cond & (F.lower("biz_id") == biz.lower())
    if channels is not None:
        cond = cond & F.col("channel").isin(*channels)
    return signups.where(cond).select("uid", "channel").distinct()


def signup_channel_filter(spark: SparkSession, base: str, biz: str = "kbime",
                          channels: tuple[str, ...] = ("31000000", "31007919")) -> DataFrame:
    return new_devices(read_table(spark, base, "device_signups"), biz, list(channels))


SIGNUP_CHANNEL_FILTER_SQL = """
select distinct uid, channel from device_signups
where uid <> '' and lower(biz_id) = 'kbime' and channel in ('31000000', '31007919')
"""

IDENTITY_TAGS = {"caller": "caller", "ua": "phone_type", "imei": "imei", "imsi": "imsi"}


def device_identities(spark: SparkSession, base: str, column: str) -> DataFrame:
    """Distinct (uid, channel, identity) of new devices joined to their start-log values."""
    devices = new_devices(read_table(spark, base, "device_signups"))
    starts = (parse_start_logs(read_table(spark, base, "start_logs"))
              .select("uid", F.col(column).alias("identity"))
              .where((F.col("uid") != "") & (F.col("identity") != "")))
    return starts.join(devices, "uid").select("uid", "channel", "identity").distinct()


def identity_collisions(spark: SparkSession, base: str, tag: str = "caller") -> DataFrame:
    """(channel, identity) values shared by more than one new device, with the sorted uids."""
    ids = device_identities(spark, base, IDENTITY_TAGS[tag])
    return shared_value_groups(ids, ["channel", "identity"], "uid")


def _identity_sql(identity: str, extra: str = "") -> str:
    return f"""
with d as (select distinct uid, channel from device_signups where uid <> '' and lower(biz_id) = 'kbime'),
s as (select uid, {identity} as identity from ({START_PARSED_SQL}) where uid <> '' and {identity} <> '' {extra}),
j as (select distinct s.uid, d.channel, s.identity from s join d on s.uid = d.uid)
"""


IDENTITY_COLLISIONS_SQL = _identity_sql("caller") + """
select channel, identity, count(*) as n_uids, string_agg(uid, ':' order by uid) as uids
from j group by channel, identity having count(*) > 1
"""


def ip_collisions(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Public IPs shared by more than one new device of a channel; detail lines are written
    per channel, most shared first."""
    out = run_dir(spark, out_dir, "ip_collisions")
    devices = new_devices(read_table(spark, base, "device_signups"))
    starts = (parse_start_logs(read_table(spark, base, "start_logs"))
              .where((F.col("uid") != "") & is_public_ip(F.col("ip"))).select("uid", "ip"))
    pairs = starts.join(devices, "uid").select("uid", "channel", "ip").distinct()
    groups = shared_value_groups(pairs, ["channel", "ip"], "uid")
    saved = write_parquet(groups, sub(out, "groups"))
    # ranges of the whole order: a large channel has several files, each of them ordered
    (saved.repartitionByRange("channel", F.desc("n_uids"), "ip")
     .sortWithinPartitions("channel", F.desc("n_uids"), "ip")
     .select("channel", F.concat_ws("~", "ip", "n_uids", "uids").alias("value"))
     .write.mode("overwrite").partitionBy("channel").text(sub(out, "detail")))
    return saved


IP_COLLISIONS_SQL = f"""
with d as (select distinct uid, channel from device_signups where uid <> '' and lower(biz_id) = 'kbime'),
s as (select uid, ip from ({START_PARSED_SQL}) where uid <> '' and {PUBLIC_IP_SQL}),
j as (select distinct s.uid, d.channel, s.ip from s join d on s.uid = d.uid)
select channel, ip, count(*) as n_uids, string_agg(uid, ':' order by uid) as uids
from j group by channel, ip having count(*) > 1
"""


def channel_excess(spark: SparkSession, base: str, tag: str = "caller",
                   out_dir: str | None = None) -> DataFrame:
    """Per channel: identities, summed distinct devices per identity, and their difference."""
    out = run_dir(spark, out_dir, "channel_excess")
    ids = device_identities(spark, base, IDENTITY_TAGS[tag])
    per_id = ids.groupBy("channel", "identity").agg(F.count("*").alias("k"))
    res = per_id.groupBy("channel").agg(F.count("*").alias("n_identities"),
                                        F.sum("k").alias("n_uids"))
    res = res.withColumn("excess", F.col("n_uids") - F.col("n_identities"))
    saved = write_parquet(res, sub(out, "table"))
    (saved.orderBy(F.desc("excess"), "channel")
     .select(F.concat_ws("~", "channel", "n_identities", "n_uids", "excess").alias("value"))
     .write.mode("overwrite").text(sub(out, "lines")))
    return saved


CHANNEL_EXCESS_SQL = _identity_sql("caller") + """
select channel, count(*) as n_identities, sum(k) as n_uids, sum(k) - count(*) as excess
from (select channel, identity, count(*) as k from j group by all) group by channel
"""


def app_sets(spark: SparkSession, base: str) -> DataFrame:
    """Per device its distinct packages: their number ``n_apps``, ``fp`` (the sum of their md5_int,
    whatever their order) and the sorted list ``pkg_list``."""
    usage = read_table(spark, base, "app_usage").where(F.col("pkg") != "")
    sets = usage.groupBy("uid").agg(F.array_sort(F.collect_set("pkg")).alias("pkgs"))
    return sets.select("uid", F.size("pkgs").cast("bigint").alias("n_apps"),
                       F.aggregate(F.transform("pkgs", lambda p: md5_int(p)), F.lit(0).cast("bigint"),
                                   lambda acc, x: acc + x).alias("fp"),
                       F.concat_ws(":", "pkgs").alias("pkg_list"))


def channel_fraud_report(spark: SparkSession, base: str) -> DataFrame:
    """Per channel and kind of identity (signal): how many new devices have one, how many share
    one with another new device of the channel, and how many identities are shared.

    All signals of a start-log line are unpivoted in one pass. Devices are marked from counts per
    identity, so an identity with very many devices is never gathered."""
    devices = new_devices(read_table(spark, base, "device_signups"))
    starts = parse_start_logs(read_table(spark, base, "start_logs")).where(F.col("uid") != "")
    signals = {"ip": F.when(is_public_ip(F.col("ip")), F.col("ip"))} | {
        tag: F.when(F.col(c) != "", F.col(c)) for tag, c in IDENTITY_TAGS.items()}
    found = starts.select("uid", F.explode(F.array(*[F.struct(
        F.lit(s).alias("signal"), v.alias("identity")) for s, v in signals.items()])).alias("s")) \
        .select("uid", "s.signal", "s.identity").where("identity is not null")
    apps = app_sets(spark, base).select("uid", F.lit("apps").alias("signal"),
                                        F.concat_ws(":", "n_apps", "fp").alias("identity"))
    ids = write_parquet(found.unionByName(apps).join(devices, "uid").select(
        "channel", "signal", "identity", "uid").distinct(), run_dir(spark, None, "fraud_identities"))
    sizes = ids.groupBy("channel", "signal", "identity").agg(F.count("*").alias("k"))
    marked = ids.join(sizes, ["channel", "signal", "identity"]).groupBy("channel", "signal", "uid").agg(
        F.max((F.col("k") > 1).cast("int")).alias("shared"))
    per_device = marked.groupBy("channel", "signal").agg(F.count("*").alias("n_devices"),
                                                         F.sum("shared").alias("n_shared"))
    groups = sizes.groupBy("channel", "signal").agg(F.count_if(F.col("k") > 1).alias("n_groups"))
    return per_device.join(groups, ["channel", "signal"]).select(
        "channel", "signal", "n_devices", "n_shared", "n_groups",
        (F.col("n_shared") / F.col("n_devices")).alias("share"))


def _signal_sql(signal: str, identity: str, where: str) -> str:
    return f"select uid, '{signal}' as signal, {identity} as identity from s where {where}"


CHANNEL_FRAUD_REPORT_SQL = f"""
with d as (select distinct uid, channel from device_signups where uid <> '' and lower(biz_id) = 'kbime'),
s as (select * from ({START_PARSED_SQL}) where uid <> ''),
f as (select uid, list_sort(list_distinct(list(pkg))) as p from app_usage where pkg <> '' group by uid),
i as ({_signal_sql('ip', 'ip', PUBLIC_IP_SQL)}
      union all {" union all ".join(_signal_sql(t, c, f"{c} <> ''") for t, c in IDENTITY_TAGS.items())}
      union all select uid, 'apps', array_to_string(p, ':') from f),
j as (select distinct channel, signal, identity, i.uid from i join d on i.uid = d.uid),
k as (select *, count(*) over (partition by channel, signal, identity) as k from j)
select channel, signal, count(distinct uid) as n_devices,
       count(distinct uid) filter (where k > 1) as n_shared,
       count(distinct identity) filter (where k > 1) as n_groups,
       count(distinct uid) filter (where k > 1) / count(distinct uid) as share
from k group by channel, signal
"""


def app_fingerprints(spark: SparkSession, base: str,
                     channels: tuple[str, ...] = ("31000000", "31007919"),
                     out_dir: str | None = None) -> DataFrame:
    """New devices of ``channels`` grouped by identical used-app sets.

    The set signature is (size, sum of md5_int over the packages): order-free and computed
    per device. Group counts and the representative list (of the least uid) are partial
    aggregations, so a farm of thousands of identical devices is combined map-side.
    """
    out = run_dir(spark, out_dir, "app_fingerprints")
    devices = new_devices(read_table(spark, base, "device_signups"), None, list(channels))
    sets = app_sets(spark, base)
    groups = (sets.join(devices, "uid").groupBy("channel", "n_apps", "fp")
              .agg(F.count("*").alias("n_users"), F.min_by("pkg_list", "uid").alias("pkg_list"))
              .where(F.col("n_users") > 1))
    saved = write_parquet(groups, sub(out, "groups"))
    (saved.repartitionByRange("channel", F.desc("n_users"), "fp")
     .sortWithinPartitions("channel", F.desc("n_users"), "fp")
     .select("channel", F.concat_ws("~", "n_apps", "fp", "n_users", "pkg_list").alias("value"))
     .write.mode("overwrite").partitionBy("channel").text(sub(out, "by_channel")))
    return saved


APP_FINGERPRINTS_SQL = """
with d as (select distinct uid, channel from device_signups
           where uid <> '' and channel in ('31000000', '31007919')),
s as (select uid, list_sort(list_distinct(list(pkg))) as pkgs from app_usage where pkg <> '' group by uid),
f as (select uid, cast(len(pkgs) as bigint) as n_apps,
             cast(list_sum(list_transform(pkgs, lambda p: ('0x' || substr(md5(p), 1, 10))::bigint % 2147483647)) as bigint) as fp,
             array_to_string(pkgs, ':') as pkg_list from s)
select channel, n_apps, fp, count(*) as n_users, arg_min(pkg_list, f.uid) as pkg_list
from f join d on f.uid = d.uid group by channel, n_apps, fp having count(*) > 1
"""


def distinct_devices(spark: SparkSession, base: str) -> DataFrame:
    """Distinct imei texts of app usage that are not blank."""
    return (read_table(spark, base, "app_usage").where(F.trim("imei") != "")
            .select("imei").distinct())


DISTINCT_DEVICES_SQL = "select distinct imei from app_usage where trim(imei) <> ''"


def imei_clones(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Devices that were collected under the same imei on the same days: copied phones, while a phone
    that was handed on has one device after the other.

    Collection windows are cut into days, so windows that overlap meet on equal days, each pair of
    devices without being a row. Days and devices are counted per imei, never gathered."""
    usage = read_table(spark, base, "app_usage").where(
        (F.length("uid") >= 15) & (F.length("imei") == 15) & F.col("col_days").between(1, 30)
        & F.col("dt").rlike("^[0-9]{8}$"))
    windows = usage.select("imei", "uid", F.try_to_date("dt", "yyyyMMdd").alias("last"), "col_days").distinct()
    day = F.explode(F.sequence(F.date_sub("last", F.col("col_days") - 1), F.col("last")))
    days = write_parquet(windows.where("last is not null").select("imei", "uid", day.alias("day")).distinct(),
                         sub(run_dir(spark, out_dir, "imei_clones"), "days"))
    devices = days.groupBy("imei", "day").agg(F.count("*").alias("devices"))
    shared = F.col("devices") > 1
    return (days.join(devices, ["imei", "day"]).groupBy("imei", "uid")
            .agg(F.count("*").alias("collected_days"), F.count_if(shared).alias("shared_days"),
                 F.min(F.when(shared, F.col("day"))).alias("first_shared"), F.max("devices").alias("max_devices"))
            .where("shared_days > 0"))


IMEI_CLONES_SQL = """
with w as (select distinct imei, uid, cast(try_strptime(dt, '%Y%m%d') as date) as last, col_days from app_usage
           where length(uid) >= 15 and length(imei) = 15 and col_days between 1 and 30
             and regexp_full_match(dt, '[0-9]{8}') and try_strptime(dt, '%Y%m%d') is not null),
d as (select distinct imei, uid, last - unnest(generate_series(0, col_days - 1))::int as day from w),
n as (select *, count(*) over (partition by imei, day) as devices from d)
select imei, uid, count(*) as collected_days, count(*) filter (where devices > 1) as shared_days,
       min(day) filter (where devices > 1) as first_shared, max(devices) as max_devices
from n group by imei, uid having max(devices) > 1
"""


def exclusive_device_users(spark: SparkSession, base: str) -> DataFrame:
    """Search users (15+ character uid) whose rows with a 15-character imei carry one imei."""
    s = read_table(spark, base, "search_log").where(
        (F.length("uid") >= 15) & (F.length("imei") == 15))
    return (s.groupBy("uid").agg(F.min("imei").alias("imei"), F.max("imei").alias("_hi"))
            .where(F.col("imei") == F.col("_hi")).drop("_hi"))


EXCLUSIVE_DEVICE_USERS_SQL = """
select uid, min(imei) as imei from search_log where length(uid) >= 15 and length(imei) = 15
group by uid having count(distinct imei) = 1
"""


# --- contact uploads --------------------------------------------------------------------------

def contact_numbers(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Normal and exceptional phone-number sets of every readable contact upload; lines
    without uid or with an unreadable payload are written to a quarantine folder."""
    out = run_dir(spark, out_dir, "contact_numbers")
    parsed = parse_contact_logs(read_table(spark, base, "contact_logs"))
    (parsed.where((F.col("uid") == "") | ~F.col("valid_json"))
     .select("dt", "line", F.when(F.col("uid") == "", "missing uid")
             .otherwise("unreadable payload").alias("reason"))
     .write.mode("overwrite").parquet(sub(out, "quarantine")))
    return contact_number_sets(parsed).select("uid", "channel", "dt", "normal", "exceptional")


def contact_triples(spark: SparkSession, base: str) -> DataFrame:
    """Distinct (uid, contact name without '~', normal phone) of all readable uploads."""
    parsed = parse_contact_logs(read_table(spark, base, "contact_logs")).where(
        (F.col("uid") != "") & F.col("valid_json"))
    e = parsed.select("uid", F.explode("entries").alias("e")).where(is_phone(F.col("e.phone")))
    return e.select("uid", F.regexp_replace("e.name", "~", "").alias("name"),
                    F.col("e.phone").alias("phone")).distinct()


def channel_contact_extract(spark: SparkSession, base: str, channel: str = "31000000") -> DataFrame:
    """Raw contact payloads uploaded from ``channel`` by a known uid (repeats kept)."""
    from shoplens.functions import kv_value
    logs = read_table(spark, base, "contact_logs")
    line = F.col("line")
    return (logs.select(kv_value(line, "uid").alias("uid"), "dt",
                        kv_value(line, "df").alias("df"),
                        kv_value(line, "flumedesds").alias("payload"))
            .where((F.col("df") == channel) & (F.col("uid") != ""))
            .select("uid", "dt", "payload"))


CHANNEL_CONTACT_EXTRACT_SQL = f"""
select uid, dt, payload from (select {kv_sql('uid')} as uid, dt, {kv_sql('df')} as df,
                                     {kv_sql('flumedesds')} as payload from contact_logs)
where df = '31000000' and uid <> ''
"""


def chosen_contact_sets(spark: SparkSession, base: str, channel: str | None = None) -> DataFrame:
    """Per uid, the normal numbers of its upload with most normal numbers; of the uploads of one
    ``channel`` if given."""
    parsed = parse_contact_logs(read_table(spark, base, "contact_logs"))
    if channel is not None:
        parsed = parsed.where(F.col("channel") == channel)
    return best_contact_sets(contact_number_sets(parsed))


def contact_id_lists(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Each device's chosen contact numbers as sorted dense integer ids ([-1] when empty);
    the number-to-id dictionary (ascending text order) is written beside the lists."""
    out = run_dir(spark, out_dir, "contact_id_lists")
    sets = chosen_contact_sets(spark, base)
    numbers = sets.select(F.explode("normal").alias("phone"))
    dictionary = write_parquet(dense_index(numbers, "phone", "id"), sub(out, "dictionary"))
    flat = sets.select("uid", F.explode("normal").alias("phone")).join(dictionary, "phone")
    ids = flat.groupBy("uid").agg(F.array_sort(F.collect_list("id")).alias("ids"))
    res = (sets.join(ids, "uid", "left")
           .select("uid", F.when(F.size("normal") == 0, F.array(F.lit(-1).cast("bigint")))
                   .otherwise(F.col("ids")).alias("ids"),
                   F.size("normal").cast("bigint").alias("n")))
    return write_parquet(res, sub(out, "id_lists"))


def _contact_sets_for_pairs(spark: SparkSession, base: str) -> DataFrame:
    return (chosen_contact_sets(spark, base).where(F.size("normal") > 0)
            .select(F.col("uid").alias("id"), F.col("normal").alias("elems")))


def contact_similarity_pairs(spark: SparkSession, base: str, eps: float = 0.6) -> DataFrame:
    """All device pairs whose chosen contact sets lie within Jaccard distance ``eps``."""
    pairs = jaccard_pairs(_contact_sets_for_pairs(spark, base), eps)
    return pairs.select(F.col("id_a").alias("uid_a"), F.col("id_b").alias("uid_b"),
                        "n_common", "distance")


def contact_similarity_approx(spark: SparkSession, base: str, eps: float = 0.6) -> DataFrame:
    """Close contact-set pairs found by MinHash banding, each verified exactly."""
    pairs = jaccard_pairs_approx(_contact_sets_for_pairs(spark, base), eps)
    return pairs.select(F.col("id_a").alias("uid_a"), F.col("id_b").alias("uid_b"),
                        "n_common", "distance")


def _cluster_contacts(spark: SparkSession, base: str, eps: float, min_pts: int,
                      channel: str | None, find_pairs) -> DataFrame:
    """Density clusters over the distinct contact sets: devices with the same set are one point
    of that weight, so a ring of identical phone books costs no more than one device."""
    sets = chosen_contact_sets(spark, base, channel).where(F.size("normal") > 0)
    sets = write_parquet(sets.select("uid", "normal", F.md5(F.concat_ws(",", "normal")).alias("book")),
                         run_dir(spark, None, "contact_sets"))
    books = write_parquet(sets.groupBy("book").agg(
        F.min("uid").alias("id"), F.count("*").alias("n"), F.first("normal").alias("elems")),
        run_dir(spark, None, "contact_books"))
    found = dbscan(find_pairs(books.select("id", "elems"), eps), min_pts, sizes=books.select("id", "n"))
    named = books.select("book", "id").join(found, "id").select("book", "cluster_id", "is_core")
    return sets.select("uid", "book").join(named, "book").select("uid", "cluster_id", "is_core")


def contact_clusters(spark: SparkSession, base: str, eps: float = 0.6, min_pts: int = 3,
                     channel: str | None = None) -> DataFrame:
    """Density clusters of devices by contact-set distance (fraud rings), of all devices or of
    those that upload from one ``channel``."""
    return _cluster_contacts(spark, base, eps, min_pts, channel, jaccard_pairs)


def contact_clusters_approx(spark: SparkSession, base: str, eps: float = 0.6, min_pts: int = 3,
                            channel: str | None = None) -> DataFrame:
    """As :func:`contact_clusters`, with MinHash pairs: for very many devices, at the price of a
    few missed ones."""
    return _cluster_contacts(spark, base, eps, min_pts, channel, jaccard_pairs_approx)


def channel_contact_rings(spark: SparkSession, base: str, eps: float = 0.6, min_pts: int = 3,
                          out_dir: str | None = None) -> DataFrame:
    """The contact clusters of each channel on its own, one row for each ring: its devices are those
    whose latest start came from the channel. Equal phone books within a channel are one point.

    The contact sets with their channels are written, so that clustering can run again."""
    out = run_dir(spark, out_dir, "channel_contact_rings")
    latest = latest_starts(parse_start_logs(read_table(spark, base, "start_logs")))
    sets = chosen_contact_sets(spark, base).where(F.size("normal") > 0).join(
        latest.where(F.col("channel") != "").select("uid", "channel"), "uid")
    sets = write_parquet(sets.select("uid", "channel", "normal", F.md5(F.concat_ws(",", "normal"))
                                     .alias("book")), sub(out, "contact_sets"))
    books = write_parquet(sets.groupBy("channel", "book").agg(
        F.min("uid").alias("id"), F.count("*").alias("n"), F.first("normal").alias("elems")),
        sub(out, "contact_books"))
    # a number counts as another one in another channel, so that channels never meet
    marked = F.transform("elems", lambda x: F.concat_ws("|", "channel", x))
    found = dbscan(jaccard_pairs(books.select("id", marked.alias("elems")), eps), min_pts,
                   sizes=books.select("id", "n"))
    rings = (sets.join(books.select("channel", "book", "id"), ["channel", "book"]).join(found, "id")
             .groupBy("channel", "cluster_id")
             .agg(F.count_if("is_core").alias("n_core"), F.count("*").alias("n_devices"),
                  F.array_sort(F.collect_list("uid")).alias("uids")))
    return write_parquet(rings, sub(out, "rings"))


def user_profile_history(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Every start of each device (uid of 15 characters or more) as one nested list, earliest
    first, starts without a readable time before all others."""
    out = run_dir(spark, out_dir, "user_profile_history")
    starts = parse_start_logs(read_table(spark, base, "start_logs")).where(F.length("uid") >= 15)
    fields = ["ctm", "ingest_time", "dt", "imei", "channel", "version", "phone_type", "imsi",
              "caller", "ip"]
    history = starts.groupBy("uid").agg(F.count("*").alias("n_starts"), F.array_sort(
        F.collect_list(F.struct(*fields))).alias("starts"))
    return write_parquet(history, sub(out, "histories"))


USER_PROFILE_HISTORY_SQL = f"""
select uid, count(*) as n_starts, list(struct_pack(ctm, ingest_time, dt, imei, channel, version,
         phone_type, imsi, caller, ip) order by ctm nulls first, ingest_time, dt, imei, channel, version,
         phone_type, imsi, caller, ip) as starts
from ({START_PARSED_SQL}) where length(uid) >= 15 group by uid
"""


# --- nested device profile --------------------------------------------------------------------

def device_profile(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """One nested profile per device: latest start, all IPs and callers, largest contact
    upload and app usage. Every side is reduced to one row per uid before the left joins."""
    out = run_dir(spark, out_dir, "device_profile")
    starts = parse_start_logs(read_table(spark, base, "start_logs")).where(F.length("uid") >= 15)
    latest = latest_starts(starts)
    cleaned = clean_phone(F.col("caller"))
    history = starts.groupBy("uid").agg(
        F.array_sort(F.collect_set(F.when(F.col("ip") != "", F.col("ip")))).alias("all_ip"),
        F.array_sort(F.collect_set(F.when(is_phone(cleaned), cleaned.cast("bigint")))).alias("callers"))
    contacts = chosen_contact_sets(spark, base).select(
        "uid", F.struct("normal", "exceptional").alias("contacts"))
    apps = (read_table(spark, base, "app_usage").where(F.col("pkg") != "")
            .select("uid", F.struct("pkg", "app_name",
                                    count_ones(F.col("bin")).alias("active_days"),
                                    F.col("col_days").alias("collect_days")).alias("a"))
            .groupBy("uid").agg(F.array_sort(F.collect_set("a")).alias("apps")))
    profile = (latest.join(history, "uid").join(contacts, "uid", "left").join(apps, "uid", "left")
               .select("uid", "channel", "imei", "imsi", "phone_type", "version",
                       F.struct(F.col("ip").alias("latest_ip"), "all_ip").alias("ip"),
                       "callers", "contacts", "apps"))
    return write_parquet(profile, sub(out, "profiles"))


