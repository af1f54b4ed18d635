import hashlib
import random
import re

from shoplens.llm.contamination import clean_documents, contamination
from shoplens.llm.licenses import PHRASES, license_scan
from tests.llm.samples import ODD_ROWS, SCHEMA, prose

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def passages():
    """Items of several lengths, and documents that hold all, a part or a changed copy of them."""
    items = [(i, prose(900 + i, 25)) for i in range(6)] + [(20, "short item"), (21, "word"), (22, None), (None, prose(950, 14))]
    items += [(23, "?!"), (3, prose(960, 12)), (24, prose(901, 25))]
    docs = list(ODD_ROWS) + [(i, prose(i, 60)) for i in range(20)]
    docs += [(100 + i, prose(i, 20) + " " + prose(900 + i, 25) + "\n" + prose(i + 50, 20)) for i in range(6)]
    docs += [(200, " ".join(prose(902, 25).split()[3:15])), (201, " ".join(prose(902, 25).split()[3:11])),
             (202, prose(901, 25).upper() + " x " + prose(901, 25)), (203, "a Short, item; word"), (204, prose(950, 14))]
    changed = prose(904, 25).split()
    changed[4] = changed[14] = "other"
    return items, docs + [(205, " ".join(changed))]


def test_contamination_equals_brute_force(spark):
    items, docs = passages()
    got = contamination(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, "item_id bigint, text string"))
    windows = {}
    for i, text in items:
        w = words_of(text)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[k:k + 10]), set()).add("" if i is None else str(i))
    want = []
    for i, text in docs:
        w, hit, names = words_of(text), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if found := windows.get(tuple(w[k:k + n])):
                    hit |= set(range(k, k + n))
                    names |= found
        digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        want.append((i, len(w), len(hit), len(names), digest, bool(hit)))
    rows = got.collect()
    assert sorted((tuple(r)[:6] for r in rows), key=str) == sorted(want, key=str)
    assert next(r for r in rows if r.doc_id == 205).n_near > 0


def test_near_matches_with_any_word_changed_added_or_left_out(spark):
    item = "ash birch cedar elm fir hazel larch maple oak pine".split()
    texts = [item] + [item[:i] + ["other"] + item[i + 1:] for i in range(10)]
    texts += [item[:i] + ["other"] + item[i:] for i in range(1, 10)] + [item[:i] + item[i + 1:] for i in range(10)]
    texts += [item[:3] + ["other"] * 3 + item[6:]]
    docs = [(i, " ".join(["so", "it", "is", *t, "and", "on"])) for i, t in enumerate(texts)]
    got = contamination(spark.createDataFrame(docs, SCHEMA),
                        spark.createDataFrame([(1, " ".join(item))], "item_id bigint, text string")).collect()
    near = {r.doc_id: r.n_near for r in got}
    assert [near[i] for i in range(len(texts))] == [0] + [1] * 29 + [0]
    assert [r.doc_id for r in got if r.contaminated] == [0]


def test_clean_documents_keep_their_columns(spark):
    items, docs = passages()
    table = spark.createDataFrame([(*d, 5) for d in docs], SCHEMA + ", row int")
    bench = spark.createDataFrame(items, "item_id bigint, text string").where("length(text) > 30")
    kept = clean_documents(table, bench)
    assert kept.columns == table.columns
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == len(docs) - 10 and ids.count(7005) == 2 and ids.count(None) == 1 and 201 in ids
    assert clean_documents(table, bench.limit(0)).count() == table.count()
    assert clean_documents(table.limit(0), bench).count() == 0


def test_license_phrases_equal_brute_force(spark):
    docs = list(ODD_ROWS) + [
        (1, "cc by nc cc by nc"), (2, "Under the MIT License, under the mit license."), (3, "under the mit licenses"),
        (4, prose(1, 30) + " Licensed under the Apache License, Version 2.0. " + prose(2, 30)), (5, "CC-BY-NC 4.0"),
        (6, "xcc by nc"), (7, "This work is licensed under the GNU General Public License, version 3."), (8, "MIT License"),
        (9, "All rights reserved. No warranty is given."), (10, "SPDX-License-Identifier: LGPL-2.1"),
        (11, "released under Creative Commons Attribution-ShareAlike 4.0"), (12, "mit der Bahn"),
        (13, "Distributed under Apache 2.0"), (14, "available under BSD"), (15, "Released under the Expat license"),
        (16, "CC BY-SA 4.0"), (17, "Apache License 2.0"), (18, "Apache 2.0 runs on FreeBSD")]
    got = license_scan(spark.createDataFrame(docs, SCHEMA)).collect()
    want = []
    for i, text in docs:
        w, places, labels = words_of(text), [], set()
        for phrase, label in PHRASES.items():
            p = phrase.split()
            at = [k for k in range(len(w)) if w[k:k + len(p)] == p]
            places += at
            labels |= {label} if at else set()
        want.append((i, len(w), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels))))
    assert sorted((tuple(r)[:6] for r in got), key=str) == sorted(want, key=str)
    labels = {r.doc_id: (r.labels, r.score) for r in got}
    assert labels[13] == ("apache-2", 0.95) and labels[14] == ("bsd", 0.95) and labels[15] == ("mit", 0.95)
    assert labels[16] == ("cc-by-sa", 0.7) and labels[17] == ("apache-2", 0.7) and labels[18] == ("", 0.0)
    assert labels[4] == ("apache-2", 1.0) and labels[7] == ("gpl-3", 0.95) and labels[8][0] == "mit"
    assert labels[9][0] == "all-rights-reserved" and labels[10] == ("lgpl-2", 1.0)
    assert labels[11][0] == "cc-by-sa" and labels[12] == ("", 0.0)


def test_licence_texts_and_ordinary_sentences(spark):
    texts = {
        "SPDX-License-Identifier: MPL-2.0": "mpl-2", "// SPDX-License-Identifier: BSD-3-Clause": "bsd-3",
        "SPDX-License-Identifier: EPL-2.0": "epl-2", "You may use it under MPL 2.0.": "mpl-2",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted": "isc", "It was released into the public domain.": "public-domain",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl-2",
        "A study published by MIT": "", "Encryption is provided by OpenSSL": "", "He took artistic license": "",
        "The Apache helicopter is available in green": "", "Songs in the public domain": ""}
    rows = license_scan(spark.createDataFrame(list(enumerate(texts)), SCHEMA)).collect()
    assert {list(texts)[r.doc_id]: r.labels for r in rows} == texts
    empty = license_scan(spark.createDataFrame([], SCHEMA))
    assert empty.count() == 0


def test_near_matches_equal_brute_force(spark):
    """Rows of few different words, so that many places hold some words of a window by chance."""
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(40)]
    items = [" ".join(rng.choices(vocabulary, k=n)) for n in (4, 10, 14, 30)]
    texts = []
    for i in range(120):
        words = rng.choices(vocabulary[: 10 + i % 31], k=70)
        part = items[i % 4].split()
        for _ in range(i % 5):
            k = rng.randrange(len(part))
            part[k:k + rng.randint(0, 1)] = rng.choices(vocabulary, k=rng.randint(0, 1))
        texts.append(" ".join(words[:30] + part + words[30:]))
    want = []
    for text in texts:
        words, n_near = text.split(), 0
        for item in map(str.split, items):
            for first in range(max(1, len(item) - 9)):
                window = item[first:first + 10]
                scored = {}
                for start in range(-12, len(words)):
                    places = [[p for p in range(start + o - 2, start + o + 3) if 0 <= p < len(words) and words[p] == w]
                              for o, w in enumerate(window)]
                    found, right = sum(map(bool, places)), sum(start + o in p for o, p in enumerate(places))
                    rare = any(start + o in p for o, p in enumerate(places))
                    if found >= 0.8 * len(window) and rare:
                        scored[start] = (right == len(window), found, right, -start)
                n_near += sum(not v[0] and v == max(w for t, w in scored.items() if abs(t - s) <= 2)
                              for s, v in scored.items())
        want.append(n_near)
    got = contamination(spark.createDataFrame(list(enumerate(texts)), SCHEMA),
                        spark.createDataFrame(list(enumerate(items)), "item_id int, text string"))
    found = {r.doc_id: r.n_near for r in got.collect()}
    assert {i for i, n in found.items() if n} == {i for i, n in enumerate(want) if n} and sum(want) > 100
