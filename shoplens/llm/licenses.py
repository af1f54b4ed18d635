"""Licence statements in documents, by ordered signature rules.

Texts are compared as their lower-case words with one blank between them. Every licence family
has a pattern for its name, and every form of statement (an identifier tag, a grant, a reference,
a bare name where nothing else is called so) has a pattern around it. Sentences of licence texts and
notices, and SPDX identifiers, have rules of their own. A rule is tried only on
texts that hold its keyword, which is a part of all it can match. Of overlapping detections the one of the better form stays: a
detection that lies within one of an equal or better form is dropped.
"""

from __future__ import annotations

import json
import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplens.llm.common import lower_ascii, saved
from shoplens.sources.tables import read_table

#: Phrases that always count, with their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

V = r"(?: v(?:ersion)?)?"
NC, ND, SA = r"(?:nc|non ?commercial)", r"(?:nd|no ?deriv\w*)", r"(?:sa|share ?alike)"
#: Conditions of the Creative Commons licences that ask for attribution.
CONDITIONS = {"": "", "-sa": f" {SA}", "-nd": f" {ND}", "-nc": f" {NC}", "-nc-sa": f" {NC} {SA}",
              "-nc-nd": f" {NC} {ND}"}
GNU = r"(?:gnu )?"
#: Label, keyword and name of each licence family. Blanks in a keyword are ends of words.
FAMILIES = [
    ("mit", " mit ", "mit"),
    ("mit", " expat ", "expat"),
    ("apache-1", "apache", rf"apache(?: software)?(?: license)?{V} 1(?: [01])?"),
    ("apache-2", "apache", rf"apache(?: software)?(?: license)?{V} 2(?: 0)?"),
    ("apache-1", "apache", rf"apache(?: software)? license{V} 1(?: [01])?"),
    ("apache-2", "apache", rf"apache(?: software)? license{V} 2(?: 0)?"),
    ("apache", "apache", r"apache(?: software)?"),
    ("bsd-0", "bsd", r"(?:0 clause bsd|bsd zero clause|0bsd)"),
    ("bsd-2", "bsd", r"(?:simplified bsd|bsd 2 clause|2 clause bsd)"),
    ("bsd-2", "freebsd", "freebsd"),
    ("bsd-3", "bsd", r"(?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd)"),
    ("bsd-4", "bsd", r"(?:original bsd|bsd 4 clause|4 clause bsd)"),
    ("bsd", "bsd", r"bsd"),
    ("gpl-1", "general public", rf"{GNU}general public license{V} 1(?: 0)?"),
    ("gpl-2", "general public", rf"{GNU}general public license{V} 2(?: 0)?"),
    ("gpl-3", "general public", rf"{GNU}general public license{V} 3(?: 0)?"),
    ("gpl", "general public", rf"{GNU}general public license"),
    ("gpl-2", "gpl", rf"{GNU}gpl ?{V} ?v?2(?: 0)?"),
    ("gpl-3", "gpl", rf"{GNU}gpl ?{V} ?v?3(?: 0)?"),
    ("gpl", "gpl", rf"{GNU}gpl"),
    ("lgpl-2", "lesser general", rf"{GNU}lesser general public license{V} 2(?: [01])?"),
    ("lgpl-3", "lesser general", rf"{GNU}lesser general public license{V} 3(?: 0)?"),
    ("lgpl", "lesser general", rf"{GNU}lesser general public license"),
    ("lgpl-2", "library general", rf"{GNU}library general public license(?:{V} 2(?: 0)?)?"),
    ("lgpl-2", "lgpl", rf"{GNU}lgpl ?{V} ?v?2(?: [01])?"),
    ("lgpl-3", "lgpl", rf"{GNU}lgpl ?{V} ?v?3(?: 0)?"),
    ("lgpl", "lgpl", rf"{GNU}lgpl"),
    ("agpl-3", "affero", rf"{GNU}affero general public license(?:{V} 3(?: 0)?)?"),
    ("agpl-3", "agpl", rf"{GNU}agpl(?: ?{V} ?v?3(?: 0)?)?"),
    ("gfdl", "free documentation", rf"{GNU}free documentation license(?:{V} 1(?: \d)?)?"),
    ("mpl-1", "mozilla", rf"mozilla public license{V} 1(?: [01])?"),
    ("mpl-2", "mozilla", rf"mozilla public license{V} 2(?: 0)?"),
    ("mpl", "mozilla", r"mozilla public license"),
    ("mpl-1", " mpl ", r"mpl v?1(?: [01])?"),
    ("mpl-2", " mpl ", r"mpl v?2(?: 0)?"),
    ("epl-1", "eclipse", rf"eclipse public license{V} 1(?: 0)?"),
    ("epl-2", "eclipse", rf"eclipse public license{V} 2(?: 0)?"),
    ("epl", "eclipse", r"eclipse public license"),
    ("cddl", "common development", r"common development and distribution license(?: 1 [01])?"),
    ("cpl-1", "common public", r"common public license(?: 1 0)?"),
    ("eupl", "european union", rf"european union public licen[cs]e(?:{V} 1 \d)?"),
    ("cc0", "cc0", r"cc0(?: 1 0)?(?: universal)?"),
    *((f"cc-by{short}", f"{cc} {by}", rf"{cc} {by}{condition}(?: [1-4] \d)?")
      for cc in ("cc", "creative commons") for by in ("by", "attribution")
      for short, condition in CONDITIONS.items()),
    ("cc", "creative commons", r"creative commons"),
    ("isc", " isc ", r"isc"),
    ("zlib", "zlib", r"zlib(?: libpng)?"),
    ("boost-1", "boost", rf"boost software license(?:{V} 1(?: 0)?)?"),
    ("artistic-1", "artistic", rf"artistic license{V} 1(?: 0)?"),
    ("artistic-2", "artistic", rf"artistic license{V} 2(?: 0)?"),
    ("artistic", "artistic", r"artistic"),
    ("unlicense", "unlicense", r"unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("python-2", "python", r"python software foundation license(?: version 2)?"),
    ("postgresql", "postgresql", r"postgresql"),
    ("openssl", "openssl", r"openssl"),
    ("php-3", "php", r"php license(?: version)? 3(?: 01?)?"),
    ("ofl-1", "open font", r"(?:sil )?open font license(?: version)?(?: 1 1)?"),
    ("odbl-1", "open database", r"open database license(?: 1 0)?"),
    ("ms-pl", "microsoft public", r"microsoft public license"),
    ("ms-rl", "microsoft reciprocal", r"microsoft reciprocal license"),
    ("public-domain", "public domain", r"public domain"),
]
#: Names that are also those of programs, organisations, places or common words: alone they say nothing.
AMBIGUOUS = {"mit", "expat", "freebsd", "bsd", "apache(?: software)?", "creative commons", "isc",
             "zlib(?: libpng)?", "artistic", "postgresql", "openssl", "public domain",
             *(rf"apache(?: software)?(?: license)?{V} {n}" for n in ("1(?: [01])?", "2(?: 0)?"))}
L = r"licen[cs]e"
#: Names that are also said of other things when the word licence follows or stands before them.
LOOSE = {"artistic", "public domain"}
GRANTED = r"(?:licen[cs]ed|released|distributed|published|available|provided|issued|offered)"
TERMS = r"(?: the)?(?: terms(?: and conditions)? of)?(?: the)?"
#: Pattern around a name, and the confidence in it, best form first.
FORMS = [
    (rf"spdx {L} identifier {{}}", 1.0),
    (rf"(?:{GRANTED}(?: \w+)?(?: under| subject to){TERMS} {{0}}(?: {L})?"
     rf"|(?:covered|governed|protected) by{TERMS} {{0}} {L})", 0.95),
    (rf"(?:see|read|accept|subject to|according to|compatible with)(?: the)? {{}} {L}", 0.8),
    (rf"{{}} {L}(?: agreement| terms| text)?", 0.7),
    (rf"{L}(?: type| name| is)? {{}}", 0.6),
]
#: Identifiers of the SPDX licence list, by label; the families' names cover others.
SPDX = {
    "afl": "AFL-1.1 AFL-1.2 AFL-2.0 AFL-2.1 AFL-3.0",
    "agpl-3": "AGPL-3.0-only AGPL-3.0-or-later AGPL-3.0",
    "apache-1": "Apache-1.0 Apache-1.1",
    "apache-2": "Apache-2.0",
    "apsl": "APSL-1.0 APSL-1.1 APSL-1.2 APSL-2.0",
    "artistic-1": "Artistic-1.0 Artistic-1.0-Perl",
    "artistic-2": "Artistic-2.0",
    "beerware": "Beerware",
    "blueoak-1": "BlueOak-1.0.0",
    "boost-1": "BSL-1.0",
    "bsd-0": "0BSD",
    "bsd-1": "BSD-1-Clause",
    "bsd-2": "BSD-2-Clause BSD-2-Clause-Patent BSD-2-Clause-Views",
    "bsd-3": "BSD-3-Clause BSD-3-Clause-Clear BSD-3-Clause-LBNL",
    "bsd-4": "BSD-4-Clause BSD-4-Clause-UC",
    "busl-1": "BUSL-1.1",
    "cddl": "CDDL-1.0 CDDL-1.1",
    "cecill": "CECILL-1.0 CECILL-2.0 CECILL-2.1 CECILL-B CECILL-C",
    "cpl-1": "CPL-1.0",
    "ecl-2": "ECL-2.0",
    "epl-1": "EPL-1.0",
    "epl-2": "EPL-2.0",
    "eupl": "EUPL-1.0 EUPL-1.1 EUPL-1.2",
    "gfdl": "GFDL-1.1 GFDL-1.2 GFDL-1.3",
    "hpnd": "HPND",
    "ipl-1": "IPL-1.0",
    "lppl-1": "LPPL-1.0 LPPL-1.2 LPPL-1.3a LPPL-1.3c",
    "mit": "MIT MIT-Modern-Variant",
    "mit-0": "MIT-0",
    "mpl-1": "MPL-1.0 MPL-1.1",
    "mpl-2": "MPL-2.0 MPL-2.0-no-copyleft-exception",
    "ms-pl": "MS-PL",
    "ms-rl": "MS-RL",
    "mulanpsl-2": "MulanPSL-2.0",
    "ncsa": "NCSA",
    "odbl-1": "ODbL-1.0",
    "ofl-1": "OFL-1.0 OFL-1.1",
    "osl": "OSL-1.0 OSL-2.0 OSL-2.1 OSL-3.0",
    "pddl-1": "PDDL-1.0",
    "php-3": "PHP-3.0 PHP-3.01",
    "python-2": "Python-2.0 PSF-2.0",
    "sspl-1": "SSPL-1.0",
    "upl-1": "UPL-1.0",
    "vim": "Vim",
    "w3c": "W3C",
    "zpl-2": "ZPL-2.0 ZPL-2.1",
}
#: Sentences of licence texts and notices: label, keyword, pattern, form.
STATEMENTS = [
    ("all-rights-reserved", "rights reserved", "(?:all|some) rights reserved", 3),
    ("proprietary", "proprietary", "proprietary and confidential", 3),
    ("proprietary", "permission", "without(?: the)?(?: prior)? written permission", 3),
    ("permissive", "permission", "permission is hereby granted free of charge", 3),
    ("permissive", "redistribution", "redistribution and use in source and binary forms", 3),
    ("no-warranty", "warranty", "without warranty of any kind", 4),
    ("mit", "permission", "permission is hereby granted free of charge to any person obtaining a copy of "
     "this software and associated documentation files", 1),
    ("mit", "permission", "the above copyright notice and this permission notice shall be included in all "
     "copies or substantial portions of the software", 1),
    ("isc", "permission", "permission to use copy modify and or distribute this software for any purpose "
     "with or without fee is hereby granted", 1),
    ("hpnd", "permission", "permission to use copy modify and distribute this software and its documentation "
     "for any purpose", 1),
    ("boost-1", "permission", "permission is hereby granted free of charge to any person or organization "
     "obtaining a copy of the software", 1),
    ("ofl-1", "permission", "permission is hereby granted free of charge to any person obtaining a copy of "
     "the font software", 1),
    ("gfdl", "permission", "permission is granted to copy distribute and or modify this document under the "
     "terms of the gnu free documentation license", 1),
    ("zlib", "permission", "permission is granted to anyone to use this software for any purpose including "
     "commercial applications", 1),
    ("bsd-3", "permission", "neither the name of .{1,120} may be used to endorse or promote products derived "
     "from this software without specific prior written permission", 1),
    ("bsd-4", "advertising", "all advertising materials mentioning features or use of this software must "
     "display the following acknowledge?ment", 1),
    ("gpl", "general public", "you can redistribute it and or modify it under the terms of the gnu general "
     "public license", 1),
    ("lgpl", "lesser general", "you can redistribute it and or modify it under the terms of the gnu lesser "
     "general public license", 1),
    ("agpl-3", "affero", "you can redistribute it and or modify it under the terms of the gnu affero general "
     "public license", 1),
    ("mpl-2", "mozilla", "this source code form is subject to the terms of the mozilla public license v 2 0", 1),
    ("mpl-1", "mozilla", "the contents of this file are subject to the mozilla public license version 1 1", 1),
    ("apache-2", "apache", "you may obtain a copy of the license at(?: https?)? www apache org licenses "
     "license 2 0", 1),
    ("unlicense", "public domain", "this is free and unencumbered software released into the public domain", 1),
    ("public-domain", "public domain", "(?:dedicated|released|placed)(?: \\w+)? (?:to|into|in) the public domain", 1),
    ("artistic", "artistic", "perl artistic licen[cs]e", 3),
    ("wtfpl", "the fuck you", "do what the fuck you want to public license", 1),
]
STATEMENTS += [(label, "spdx", rf"spdx {L} identifier {re.sub('[^a-z0-9]+', ' ', name.lower())}", 0)
               for label, names in SPDX.items() for name in names.split()]
#: A bare name that only a licence has counts as much as a name followed by the word.
BARE = 3
KEYWORDS = sorted({w for _, w, _ in FAMILIES} | {w for _, w, _, _ in STATEMENTS})


def rules(spark: SparkSession) -> DataFrame:
    """``(rule, label, keyword, pattern, form)``, a few hundred rows."""
    made = [(label, word, form.format(name), i) for label, word, name in FAMILIES
            for i, (form, _) in enumerate(FORMS) if i < BARE or name not in LOOSE] + STATEMENTS
    made += [(label, word, name, BARE) for label, word, name in FAMILIES if name not in AMBIGUOUS]
    rows = [{"rule": i, "label": label, "keyword": word, "pattern": f"(?<= ){pattern}(?= )", "form": form}
            for i, (label, word, pattern, form) in enumerate(made)]
    # one literal: a column for each value would take longer to plan than the scan
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), (
        "array<struct<rule: int, label: string, keyword: string, pattern: string, form: int>>"))))


def _n_blanks(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" ")))


def _phrase(phrase: str) -> Column:
    """Places of a phrase in the blank-padded ``words``: how many, the first and the last start,
    counted in words from 0."""
    delimiter = F.lit(f" {phrase} ")
    found = F.instr("words", f" {phrase} ")
    after = _n_blanks(F.substring_index("words", f" {phrase} ", -1))
    return F.when(F.contains("words", delimiter), F.struct(
        F.regexp_count("words", F.lit(f"(?<= ){phrase}(?= )")).alias("n"),
        _n_blanks(F.substring("words", F.lit(1), found - 1)).alias("first"),
        (F.col("n_words") - after - len(phrase.split())).alias("last"), F.lit(PHRASES[phrase])
        .alias("label")))


def detections(texts: DataFrame) -> DataFrame:
    """``(row, label, form, start, end)`` for ``texts (row, words, held)``, ``held`` being the
    KEYWORDS in ``words``: the detections that stay, with places in characters of ``words``."""
    table = rules(texts.sparkSession)
    tried = (texts.select("row", "words", F.explode("held").alias("keyword"))
             .join(F.broadcast(table), "keyword").where(F.rlike("words", F.col("pattern"))))
    # mark the matches, and cut before each of them
    marked = F.regexp_replace("words", F.col("pattern"), F.lit("\x01$0\x02"))
    parts = tried.select("row", "rule", "label", "form",
                         F.posexplode(F.split(marked, "\x01")).alias("k", "part"))
    before = Window.partitionBy("row", "rule").orderBy("k").rowsBetween(
        Window.unboundedPreceding, -1)
    spans = (parts.withColumn("start", F.sum(F.length(F.replace("part", F.lit("\x02")))).over(before))
             .where("k > 0")
             .withColumn("end", F.col("start") + F.instr("part", "\x02") - 1))
    wider = Window.partitionBy("row").orderBy("start", F.desc("end"), "form", "rule").rowsBetween(
        Window.unboundedPreceding, -1)
    reach = F.array(*[F.max(F.when(F.col("form") <= i, F.col("end"))).over(wider)
                      for i in range(len(FORMS))])
    return (spans.withColumn("reach", F.get(reach, F.col("form")))
            .where("reach is null or reach < end").select("row", "label", "form", "start", "end"))


def license_scan(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row of ``docs``: ``doc_id``, ``n_words``, ``n_base`` (places of PHRASES),
    ``first_word`` and ``last_word`` (their smallest and largest start, null without any),
    ``base_labels``, ``labels`` (those of the rules too), and ``score``, the confidence of the best
    detection. Null texts have no words; repeated rows are answered one by one."""
    parted = F.trim(F.regexp_replace(lower_ascii(F.coalesce(text, F.lit(""))),
                                     r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"),
                       F.concat(F.lit(" "), parted, F.lit(" ")).alias("words")) \
        .withColumn("n_words", F.when(F.col("words") == "  ", 0).otherwise(_n_blanks(F.col("words"))
                                                                           - 1).cast("bigint"))
    held = F.array_compact(F.array(*(F.when(F.contains("words", F.lit(w)), F.lit(w))
                                     for w in KEYWORDS)))
    rows = rows.select("row", "doc_id", "n_words", F.array_compact(F.array(
        *map(_phrase, PHRASES))).alias("base"), "words", held.alias("held"))
    rows = saved(rows.withColumn("words", F.when(F.size("held") > 0, F.col("words"))), "texts")
    found = saved(detections(rows.where("words is not null").select("row", "words", "held")),
                  "detections")
    confidence = reduce(lambda c, i: c.when(F.col("form") == i, FORMS[i][1]),
                        range(1, len(FORMS)), F.when(F.col("form") == 0, FORMS[0][1]))
    by_row = found.groupBy("row").agg(F.collect_set("label").alias("more"),
                                      F.max(confidence).alias("confidence"))
    base = F.col("base")
    base_labels = F.array_distinct(base["label"])
    total = F.aggregate(base["n"], F.lit(0), lambda a, b: a + b)
    return rows.drop("words", "held").join(by_row, "row", "left").select(
        "doc_id", "n_words", total.cast("bigint").alias("n_base"),
        F.array_min(base["first"]).cast("bigint").alias("first_word"),
        F.array_max(base["last"]).cast("bigint").alias("last_word"),
        F.concat_ws(",", F.array_sort(base_labels)).alias("base_labels"),
        F.concat_ws(",", F.array_sort(F.array_union(base_labels, F.coalesce(
            "more", F.array().cast("array<string>"))))).alias("labels"),
        F.when(F.size(base) > 0, 1.0).otherwise(F.coalesce("confidence", F.lit(0.0))).alias("score"))


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """Scan the whole ``documents`` table for licence statements."""
    return license_scan(read_table(spark, base, "documents"))
