"""Alerts on new devices while sign-ups and start logs stream in.

Spark keeps a small state for each key (an address, a device) between batches. States hold only what
can still change a result, and their content does not depend on the order in which rows arrive, so
rows may be repeated, late or cut into any batches. Results go to tables with one row for each key.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from shoplens.functions import is_public_ip
from shoplens.operators.logs import parse_start_logs
from shoplens.plans.devices import PUBLIC_IP_SQL, START_PARSED_SQL, new_devices
from shoplens.plans.outputs import run_dir, sub
from shoplens.sources.tables import read_table
from shoplens.streaming.tables import merge_by_key, merged_table, read_table_stream, run_to_end

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
DAY = 86_400_000_000  # microseconds


def _keep_latest(changes: DataFrame, batch_id: int, path: str, keys: list[str]) -> None:
    """Keep the row of the latest batch for each key."""
    values = [c for c in changes.columns if c not in keys]
    merge_by_key(changes.withColumn("written", F.lit(batch_id).cast("bigint")), batch_id, path, keys,
                 lambda rows: rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "written").alias("v"),
                                                      F.max("written").alias("written"))
                 .select(*keys, "v.*", "written"))


def run_with_state(spark: SparkSession, stream: DataFrame, path: str, keys: list[str], checkpoint: str) -> None:
    """Run a stream that keeps state for each key, and keep its latest rows in the table at ``path``."""
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKS_DB)  # the only store that holds such state
    try:
        run_to_end(stream, lambda df, epoch: _keep_latest(df, epoch, path, keys), checkpoint, "update")
    finally:
        spark.conf.set(STATE_STORE, before) if before else spark.conf.unset(STATE_STORE)


# --- several new devices on one caller or address --------------------------------------------------

def _earliest(seen: pd.DataFrame, devices: int) -> pd.DataFrame:
    """One row for each day and device of an identity, with its first and last start. On a day with
    more than ``devices`` devices, those after the first so many can never be needed."""
    seen = seen.groupby(["kind", "identity", "day", "uid"], as_index=False).agg({"first": "min", "last": "max"})
    place = seen.groupby(["kind", "identity", "day"])["first"].rank(method="min")
    return seen[place <= devices]


def first_alert(seen: dict[tuple[int, str], tuple[int, int]], devices: int, days: int) -> tuple[int, list[str]] | None:
    """The earliest time at which ``seen`` has ``devices`` devices within ``days`` days, and those
    devices. ``seen`` maps a day and device to the first and last start on that day."""
    for time in sorted({first for first, _ in seen.values()}):
        uids = {uid for (_, uid), (first, last) in seen.items() if first <= time and last > time - days * DAY}
        if len(uids) >= devices:
            return time, sorted(uids)
    return None


class SharedIdentity(StatefulProcessor):
    """Keeps the devices seen on one identity, up to its alert."""

    def __init__(self, devices: int, days: int):
        self.devices, self.days = devices, days

    def init(self, handle) -> None:
        self.state = handle.getValueState(
            "seen", "alert bigint, uids string, seen array<struct<day: int, uid: string, first: bigint, last: bigint>>")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        alert, told, old = self.state.get() if self.state.exists() else (None, None, [])
        seen = {(day, uid): (first, last) for day, uid, first, last in old}
        for r in rows:
            if alert is None or r.first <= alert:
                first, last = seen.get((r.day, r.uid), (r.first, r.last))
                seen[r.day, r.uid] = min(first, r.first), max(last, r.last)
        found = first_alert(seen, self.devices, self.days)
        if found:
            # only starts from before the alert can still bring it forward
            seen = {k: v for k, v in seen.items() if v[0] <= found[0]}
        now = (found[0], "\n".join(found[1])) if found else (None, None)
        self.state.update((*now, [(day, uid, *v) for (day, uid), v in seen.items()]))
        if found and now != (alert, told):
            yield Row(kind=key[0], identity=key[1], alert_micros=found[0], uids=found[1])

    def close(self) -> None:
        pass


def fraud_alerts_stream(spark: SparkSession, base: str, devices: int = 3, days: int = 7,
                        out_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """One alert for each caller number or public address that ``devices`` new devices have used
    within ``days`` days: when the last of them turned up, and which they are.

    Time is when a start was received. Should older starts arrive later and show the same earlier,
    the alert is corrected; there is never a second one. Before starts meet by identity, every task
    reduces its own to a few for each day, so an address with very many devices stays small."""
    out = run_dir(spark, out_dir, "fraud_alerts_stream")
    known = new_devices(read_table(spark, base, "device_signups")).select("uid").distinct()
    starts = parse_start_logs(read_table_stream(spark, base, "start_logs", max_files_per_trigger)).where("uid <> ''")
    identities = F.explode(F.create_map(
        F.lit("caller"), F.when(F.col("caller") != "", F.col("caller")),
        F.lit("ip"), F.when(is_public_ip(F.col("ip")), F.col("ip"))))
    micros = F.unix_micros("ingest_time")
    seen = (starts.join(known, "uid").select("uid", "ingest_time", identities.alias("kind", "identity"))
            .where("identity is not null").select("kind", "identity", "uid", F.floor(micros / DAY).cast("int").alias("day"),
                                                  micros.alias("first"), micros.alias("last")))
    reduced = seen.mapInPandas(lambda parts: (_earliest(p, devices) for p in parts), seen.schema)
    alerts = reduced.groupBy("kind", "identity").transformWithState(
        SharedIdentity(devices, days), "kind string, identity string, alert_micros bigint, uids array<string>",
        outputMode="Update", timeMode="None")
    run_with_state(spark, alerts, sub(out, "alerts"), ["kind", "identity"], sub(out, "checkpoint"))
    kept = merged_table(spark, sub(out, "alerts"),
                        "kind string, identity string, alert_micros bigint, uids array<string>, written bigint")
    return kept.select("kind", "identity", F.timestamp_micros("alert_micros").alias("alert_time"), "uids")


FRAUD_ALERTS_STREAM_SQL = f"""
with d as (select distinct uid from device_signups where uid <> '' and lower(biz_id) = 'kbime'),
s as (select * from ({START_PARSED_SQL}) where uid in (select uid from d)),
i as (select distinct 'caller' as kind, caller as identity, uid, ingest_time as t from s where caller <> ''
      union select distinct 'ip', ip, uid, ingest_time from s where {PUBLIC_IP_SQL}),
w as (select a.kind, a.identity, a.t, list_sort(list_distinct(list(b.uid))) as uids
      from (select distinct kind, identity, t from i) a join i b
        on a.kind = b.kind and a.identity = b.identity and b.t <= a.t and b.t > a.t - interval 7 days
      group by all)
select kind, identity, min(t) as alert_time, arg_min(uids, t) as uids from w where len(uids) >= 3 group by kind, identity
"""


# --- sign-ups and first starts ----------------------------------------------------------------------

class FirstStarts(StatefulProcessor):
    """Keeps a device's sign-up days by channel and the first start of each of its days."""

    def __init__(self, days: int):
        self.days = days

    def init(self, handle) -> None:
        self.state = handle.getValueState("device", "signups map<string, int>, starts array<struct<day: int, first: bigint>>")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        signups, starts = map(dict, self.state.get() if self.state.exists() else ({}, {}))
        before = self.matched(signups, starts)
        for r in rows:
            if r.channel is None:
                starts[r.day] = min(r.first, starts.get(r.day, r.first))
            else:
                signups[r.channel] = min(r.day, signups.get(r.channel, r.day))
        self.state.update((signups, list(starts.items())))
        for channel, match in self.matched(signups, starts).items():
            if before.get(channel) != match:
                yield Row(uid=key[0], channel=channel, signup=match[0], first=match[1])

    def matched(self, signups: dict[str, int], starts: dict[int, int]) -> dict[str, tuple[int, int | None]]:
        """The sign-up day and the first start in time of each channel."""
        return {channel: (day, min((t for d, t in starts.items() if day <= d <= day + self.days), default=None))
                for channel, day in signups.items()}

    def close(self) -> None:
        pass


def _first_of_day(rows: pd.DataFrame) -> pd.DataFrame:
    return rows.groupby(["uid", "channel", "day"], as_index=False, dropna=False).agg({"first": "min"})


def signup_first_start(spark: SparkSession, base: str, days: int = 7, out_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Every sign-up with the device's first start on its day or one of the ``days`` days after it.

    Both tables are read as streams, and either side may come first. A sign-up is listed as not
    started until a start in time arrives. Starts received more than ``days`` days after their client
    time do not count."""
    out = run_dir(spark, out_dir, "signup_first_start")
    epoch_day = lambda date: F.unix_date(date).alias("day")
    signups = read_table_stream(spark, base, "device_signups", max_files_per_trigger).where(
        (F.col("uid") != "") & F.col("dt").rlike("^[0-9]{8}$"))
    signups = signups.select("uid", "channel", epoch_day(F.try_to_date("dt", "yyyyMMdd")),
                             F.lit(None).cast("bigint").alias("first")).where("day is not null and channel is not null")
    starts = parse_start_logs(read_table_stream(spark, base, "start_logs", max_files_per_trigger)).where(
        (F.col("uid") != "") & (F.unix_micros("ingest_time") - F.unix_micros("ctm") <= days * DAY))
    starts = starts.select("uid", F.lit(None).cast("string").alias("channel"), epoch_day(F.to_date("ctm")),
                           F.unix_micros("ctm").alias("first"))
    both = signups.unionByName(starts)
    reduced = both.mapInPandas(lambda parts: map(_first_of_day, parts), both.schema)
    matches = reduced.groupBy("uid").transformWithState(
        FirstStarts(days), "uid string, channel string, signup int, first bigint", outputMode="Update", timeMode="None")
    run_with_state(spark, matches, sub(out, "signups"), ["uid", "channel"], sub(out, "checkpoint"))
    kept = merged_table(spark, sub(out, "signups"),
                        "uid string, channel string, signup int, first bigint, written bigint")
    return kept.select("uid", "channel", F.date_from_unix_date("signup").alias("signup_day"),
                       F.timestamp_micros("first").alias("first_start"), F.col("first").isNotNull().alias("started"))


SIGNUP_FIRST_START_SQL = f"""
with d as (select uid, channel, min(cast(try_strptime(dt, '%Y%m%d') as date)) as signup_day from device_signups
           where uid <> '' and regexp_full_match(dt, '[0-9]{{8}}') and try_strptime(dt, '%Y%m%d') is not null
           group by uid, channel),
s as (select distinct uid, ctm from ({START_PARSED_SQL}) where uid <> '' and ctm >= ingest_time - interval 168 hours)
select d.uid, d.channel, d.signup_day, min(s.ctm) as first_start, min(s.ctm) is not null as started
from d left join s on s.uid = d.uid and cast(s.ctm as date) between d.signup_day and d.signup_day + 7
group by d.uid, d.channel, d.signup_day
"""
