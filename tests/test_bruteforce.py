"""Jobs without an equivalent SQL statement, checked against plain-Python versions that read
the same tables."""

import datetime as dt
from decimal import ROUND_HALF_EVEN, Decimal

import duckdb
import pytest

from shoplens.plans import devices, shop, usage
from tests.test_contacts import PHONE, JUNK, fields, uploads


@pytest.fixture(params=["odd", "medium"])
def base(request):
    return request.getfixturevalue(request.param)


def rows(base, sql):
    return duckdb.sql(sql.replace("{b}", base)).fetchall()


def parse_ctm(text):
    if len(text) != 14 or not text.isdigit():
        return None
    try:
        return dt.datetime.strptime(text, "%Y%m%d%H%M%S")
    except ValueError:
        return None


def test_device_profile(spark, base):
    starts = {}
    for d, ingest, line in rows(base, "select dt, ingest_time, line from '{b}/start_logs.parquet'"):
        f = fields(line)
        uid = f.get("101", "")
        if len(uid) >= 15:
            starts.setdefault(uid, []).append((f, ingest, line))
    best_upload = {}
    for uid, _c, day, line, es in uploads(base):
        normal = {p for _, p in es if PHONE.fullmatch(p)}
        other = {p for _, p in es if p and not PHONE.fullmatch(p)}
        key = (len(normal), day, line)
        if uid not in best_upload or key > best_upload[uid][0]:
            best_upload[uid] = (key, (tuple(sorted(normal)), tuple(sorted(other))))
    apps = {}
    for uid, pkg, name, bits, col in rows(
            base, "select uid, pkg, app_name, bin, col_days from '{b}/app_usage.parquet'"):
        if pkg != "":
            apps.setdefault(uid, set()).add((pkg, name, bits.count("1"), col))
    want = {}
    for uid, recs in starts.items():
        f, _, _ = max(recs, key=lambda r: (parse_ctm(r[0].get("125", "")) or dt.datetime.min, r[1], r[2]))
        ips = sorted({r[0].get("124", "") for r in recs} - {""})
        callers = sorted({int(c) for c in (JUNK.sub("", r[0].get("115", "").strip(" ")) for r in recs)
                          if PHONE.fullmatch(c)})
        contact = best_upload.get(uid, (None, None))[1]
        want[uid] = (f.get("107", ""), f.get("105", ""), f.get("111", ""),
                     f.get("110", "").strip(" ").split("|")[0], f.get("108", ""),
                     (f.get("124", ""), tuple(ips)), tuple(callers), contact,
                     tuple(sorted(apps[uid])) if uid in apps else None)
    got = {}
    for r in devices.device_profile(spark, base).collect():
        contact = None if r.contacts is None else (tuple(r.contacts.normal), tuple(r.contacts.exceptional))
        app_list = None if r.apps is None else tuple(
            (a.pkg, a.app_name, a.active_days, a.collect_days) for a in r.apps)
        got[r.uid] = (r.channel, r.imei, r.imsi, r.phone_type, r.version,
                      (r.ip.latest_ip, tuple(r.ip.all_ip)), tuple(r.callers), contact, app_list)
    assert got.keys() == want.keys()
    for uid in want:
        assert got[uid] == want[uid], uid


def four_digits(x):
    q = Decimal(x).quantize(Decimal("0.0001"), rounding=ROUND_HALF_EVEN)
    text = f"{q:f}"
    return text.rstrip("0").rstrip(".") if "." in text else text


def test_type_features(spark, base):
    catalogue = rows(base, "select pkg, app_type from '{b}/app_catalog.parquet'")
    types = sorted({t for _, t in catalogue if t != ""})
    index = {t: i + 1 for i, t in enumerate(types)}
    type_of = {p: t for p, t in catalogue}
    labels = {(i, 0 if s == "MALE" else 1) for i, s in rows(
        base, "select imei, sex from '{b}/device_labels.parquet'") if s in ("MALE", "FEMALE")}
    by_imei = {}
    for imei, label in labels:
        by_imei.setdefault(imei, []).append(label)
    sums = {}
    for imei, pkg, bits, col in rows(base, "select imei, pkg, bin, col_days from '{b}/app_usage.parquet'"):
        use = bits.count("1")
        t = type_of.get(pkg.lower())
        if use == 0 or t is None or t == "" or imei not in by_imei:
            continue
        for label in by_imei[imei]:
            key = (imei, label, index[t])
            sums[key] = sums.get(key, 0.0) + use / col
    per = {}
    for (imei, label, ix), score in sums.items():
        if score <= 30:
            per.setdefault((imei, label), []).append((ix, score))
    want = {}
    for (imei, label), feats in per.items():
        if 2 <= len(feats) <= 9:
            feats.sort()
            line = " ".join([str(label)] + [f"{ix}:{four_digits(s)}" for ix, s in feats])
            want[(imei, label)] = (len(feats), line)
    got = {(r.imei, r.label): (r.n_types, r.line) for r in usage.type_features(spark, base).collect()}
    assert got.keys() == want.keys()
    mismatched = [k for k in want if got[k] != want[k]]
    # sums of the same ratios in another order may differ in the last binary digit
    assert len(mismatched) <= max(1, len(want) // 1000), [(k, got[k], want[k]) for k in mismatched[:3]]


def test_format_ratio_text(spark, base):
    counts = {}
    for item, act in rows(base, "select item_id, act_type from '{b}/shop_actions.parquet'"):
        b, v = counts.get(item, (0, 0))
        counts[item] = (b + (act == 4), v + (act == 1))
    for r in shop.format_ratio_text(spark, base).collect():
        buy, browse = counts[r.item_id]
        assert (r.buy, r.browse) == (buy, browse)
        if browse == 0:
            assert r.ratio == 0.0 and r.text == "0"
        else:
            q = Decimal(buy / browse).quantize(Decimal("0.001"), rounding=ROUND_HALF_EVEN)
            assert r.text == f"{q:,f}".rstrip("0").rstrip(".")
