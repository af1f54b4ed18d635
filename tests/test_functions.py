"""Scalar column functions on small made-up rows."""

from decimal import ROUND_HALF_EVEN, Decimal

from pyspark.sql import functions as F

from shoplens.functions import (format_decimal, hex_decode, hex_encode, ip_to_long,
                                is_ip, is_public_ip, kv_value, md5_int,
                                shortest_double_text, to_fullwidth, to_halfwidth)
from shoplens.plans.shop import age_level

SEP = "\u001f"


def one(spark, expr, value, schema="x string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("x")).alias("y")).first().y


def test_md5_int_known_value(spark):
    assert one(spark, md5_int, "abc") == 22059356


def test_hex_round_trip(spark):
    text = "Wendei 59 ä€"
    hexed = one(spark, hex_encode, text)
    assert hexed == text.encode("utf-8").hex().upper()
    assert one(spark, lambda c: hex_decode(hex_encode(c)), text) == text


def test_kv_value_rules(spark):
    # made-up log line: repeated key (later wins), empty value dropped, '~' inside a value
    line = SEP.join(["101~first", "124~1.1.1.1", "NET~5G", "124~", "101~second", "x", "~v",
                     "115~a~b"])
    df = spark.createDataFrame([(line,)], "line string")
    row = df.select(kv_value(F.col("line"), "101").alias("uid"), kv_value(F.col("line"), "124").alias("ip"),
                    kv_value(F.col("line"), "net").alias("net"), kv_value(F.col("line"), "115").alias("c"),
                    kv_value(F.col("line"), "999").alias("absent")).first()
    assert row.uid == "second"
    assert row.ip == "1.1.1.1"
    assert row.net == "5G"
    assert row.c == "a~b"
    assert row.absent == ""


def test_ip_rules(spark):
    cases = {"8.8.8.8": (True, 134744072, True), "8.8.8.100": (True, 134744164, True),
             "10.1.2.3": (True, 167838211, False), "172.16.0.1": (True, 2886729729, False),
             "172.32.0.1": (True, 2887778305, True), "192.168.1.1": (True, 3232235777, False),
             "256.1.1.1": (False, 0, False), " 1.2.3.4": (False, 0, False), "1.2.3": (False, 0, False),
             "": (False, 0, False)}
    df = spark.createDataFrame([(k,) for k in cases], "x string")
    got = {r.x: (r.a, r.b, r.c) for r in df.select(
        "x", is_ip(F.col("x")).alias("a"), ip_to_long(F.col("x")).alias("b"),
        is_public_ip(F.col("x")).alias("c")).collect()}
    assert got == cases


def test_age_level(spark):
    cases = {"15-": 0, "16-25": 1, "26-35": 2, "36-45": 3, "46-55": 4, "56+": 5, "-1": -1,
             "15": -1, "x": -2, "": -2, "99-": -2}
    df = spark.createDataFrame([(k,) for k in cases], "x string")
    got = {r.x: r.y for r in df.select("x", age_level(F.col("x")).alias("y")).collect()}
    assert got == cases


def test_format_decimal_matches_exact_half_even(spark):
    pairs = [(n, d) for d in range(1, 90) for n in range(0, 200, 7)] + [(1234567, 3), (161, 80)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select("n", "d", format_decimal(F.col("n") / F.col("d"), 3).alias("t")).collect()
    for r in got:
        q = Decimal(r.n / r.d).quantize(Decimal("0.001"), rounding=ROUND_HALF_EVEN)
        want = f"{q:,f}".rstrip("0").rstrip(".")
        assert r.t == want, (r.n, r.d, r.t, want)


def test_shortest_double_text(spark):
    values = [0.0001, 0.0118, 2.0, 0.0, 0.3958, 1.5e-7, 12345678.5, 0.1 + 0.2]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.t for r in df.select(shortest_double_text(F.col("x")).alias("t")).collect()]
    for v, t in zip(values, got):
        assert "E" not in t and "." in t
        assert float(t) == v


def test_width_folding_round_trip(spark):
    text = "ＡＢＣ　１２３！ｘ ok"
    half = one(spark, to_halfwidth, text)
    assert half == "ABC 123!x ok"
    assert one(spark, lambda c: to_halfwidth(to_fullwidth(to_halfwidth(c))), text) == half


def test_date_helpers(spark):
    from shoplens.functions import date_shift, days_between, minute_key, minutes_between_capped, past_days
    df = spark.createDataFrame([("2016-02-02 23:17:44", "2016-02-04 23:17:43")], "a string, b string")
    a, b = F.to_timestamp("a"), F.to_timestamp("b")
    r = df.select(minute_key(a).alias("k"), days_between(a, b).alias("d"),
                  minutes_between_capped(a, b).alias("m"), past_days(F.to_date(a), 3).alias("p"),
                  date_shift(F.to_date(a), -2).alias("s")).first()
    assert r.k == "02022317" and r.d == 1 and r.m == 29
    assert [str(x) for x in r.p] == ["2016-01-30", "2016-01-31", "2016-02-01"]
    assert str(r.s) == "2016-01-31"


def test_text_and_set_helpers(spark):
    from shoplens.functions import jaccard_distance, json_get, strip_separators, tagged_words
    df = spark.createDataFrame([("好:a~天气:n~,:w~很:d~大:a~3:m", "a ~b:c", '{"x": {"y": 5}}')],
                               "t string, s string, j string")
    r = df.select(tagged_words(F.col("t")).alias("w"), strip_separators(F.col("s")).alias("s"),
                  json_get(F.col("j"), "$.x.y").alias("j"),
                  jaccard_distance(F.array(F.lit("a"), F.lit("b")), F.array(F.lit("b"), F.lit("c"))).alias("d"),
                  jaccard_distance(F.array().cast("array<string>"), F.array().cast("array<string>")).alias("e")).first()
    assert r.w == ["天气", "很"]
    assert r.s == "abc" and r.j == "5"
    assert abs(r.d - 2 / 3) < 1e-12 and r.e == 1.0
