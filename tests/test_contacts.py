"""Contact-upload jobs against a plain-Python reading of the same lines."""

import json
import re

import duckdb
import pytest

from shoplens.plans import devices

SEP = "\u001f"
JUNK = re.compile(r"[\s+\-~,']")
PHONE = re.compile(r"[0-9]{11}|[0-9]{13}")


def fields(line):
    out = {}
    for token in line.split(SEP):
        i = token.find("~")
        if i > 0 and len(token) > i + 1:
            out[token[:i].lower()] = token[i + 1:]
    return out


def entries(payload):
    info = payload.get("contactInfo") if isinstance(payload, dict) else None
    for element in info if isinstance(info, list) else []:
        for name, obj in (element.items() if isinstance(element, dict) else []):
            sis = obj.get("sis") if isinstance(obj, dict) else None
            for s in sis if isinstance(sis, list) else []:
                nm = s.get("nm") if isinstance(s, dict) else None
                for e in nm if isinstance(nm, list) else []:
                    ifi = e.get("ifi") if isinstance(e, dict) else None
                    if isinstance(ifi, str):
                        yield name, JUNK.sub("", ifi.strip())


def uploads(base):
    rows = duckdb.sql(f"select dt, line from '{base}/contact_logs.parquet'").fetchall()
    for dt, line in rows:
        f = fields(line)
        uid = f.get("uid", "")
        if not uid:
            continue
        try:
            payload = json.loads(f.get("flumedesds", ""))
        except ValueError:
            continue
        yield uid, f.get("df", ""), dt, line, list(entries(payload))


@pytest.fixture(params=["odd", "medium"])
def base(request):
    return request.getfixturevalue(request.param)


def test_contact_numbers(spark, base):
    want = []
    for uid, channel, dt, _line, es in uploads(base):
        phones = {p for _, p in es}
        normal = sorted(p for p in phones if PHONE.fullmatch(p))
        other = sorted(p for p in phones if p and not PHONE.fullmatch(p))
        want.append((uid, channel, dt, tuple(normal), tuple(other)))
    got = [(r.uid, r.channel, r.dt, tuple(r.normal), tuple(r.exceptional))
           for r in devices.contact_numbers(spark, base).collect()]
    assert sorted(got) == sorted(want)


def test_contact_triples(spark, base):
    want = {(uid, name.replace("~", ""), p) for uid, _c, _d, _l, es in uploads(base)
            for name, p in es if PHONE.fullmatch(p)}
    got = [(r.uid, r.name, r.phone) for r in devices.contact_triples(spark, base).collect()]
    assert len(got) == len(set(got))
    assert set(got) == want


def test_contact_id_lists(spark, base):
    best = {}
    for uid, _c, dt, line, es in uploads(base):
        normal = {p for _, p in es if PHONE.fullmatch(p)}
        key = (len(normal), dt, line)
        if uid not in best or key > best[uid][0]:
            best[uid] = (key, normal)
    numbers = sorted({p for _, s in best.values() for p in s})
    ids = {p: i for i, p in enumerate(numbers)}
    want = {uid: (tuple(sorted(ids[p] for p in s)) if s else (-1,), len(s)) for uid, (_, s) in best.items()}
    got = {r.uid: (tuple(r.ids), r.n) for r in devices.contact_id_lists(spark, base).collect()}
    assert got == want
