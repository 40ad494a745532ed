"""Column rules: hashes, validation, labels, freshness, times and number formats."""

import datetime as dt

from pyspark.sql import functions as F

from railboard.functions import jsonpath as J
from railboard.functions import rules
from railboard.functions.times import iso_utc_text, parse_instant, round_half_away


def one(spark, expr, schema="x int", row=(1,)):
    return spark.createDataFrame([row], schema).select(expr.alias("v")).first()["v"]


def test_event_hash_matches_known_vectors(spark):
    df = spark.createDataFrame(
        [("856b4570-902e-4007-beb7-198b0dc41453", "297", "000", None, 1, 3577, None, 6)],
        "b string, t string, n string, l string, d int, c int, s string, x int",
    )
    got = df.select(rules.event_hash(*[F.col(c) for c in df.columns]).alias("h")).first()["h"]
    assert got == "fb6facc1467cd5244967b5dfe78555144bcfe7d6376fb714972b280435f63fad"


def test_event_hash_separates_null_from_empty(spark):
    df = spark.createDataFrame(
        [("poll-7f", "K58", None), ("poll-7f", "K58", ""), ("poll-7f", "W7", None)],
        "b string, t string, z string",
    )
    hashes = [r["h"] for r in df.select(rules.event_hash(F.col("b"), F.col("t"), F.col("z")).alias("h")).collect()]
    assert hashes[0] == "fb5e468a11a1abf577f5a50d2c5c55946ef61798eff85ed4292806ef60e43c94"
    assert hashes[1] == "d24f8027b012fb4eec419d02c5564344405657c698d98bff0257cde41fa058ab"
    assert len(set(hashes)) == 3


def test_content_hash_ignores_key_order_and_spacing(spark):
    df = spark.createDataFrame(
        [('{"Lines":[{"LineCode":"ZU","DisplayName":"Zuri"}]}',), ('{ "Lines": [ {"DisplayName": "Zuri", "LineCode": "ZU"} ] }',)],
        "p string",
    )
    hashes = {r["h"] for r in df.select(J.content_hash("p").alias("h")).collect()}
    assert hashes == {"a7c9023d27339a3642b77f8db7b5dc0b109ec37db5a8c1779dd35264477bb995"}


def test_validation_order_and_edge_values(spark):
    df = spark.createDataFrame(
        [("123", 456), (None, 456), ("123", None), ("", 1), (None, None), ("0", 0), (" ", 5)],
        "t string, c int",
    )
    got = [r["e"] for r in df.select(rules.validation_error(F.col("t"), F.col("c")).alias("e")).collect()]
    assert got == [None, "missing TrainId", "missing CircuitId", "missing TrainId", "missing TrainId", None, None]


def test_direction_labels(spark):
    df = spark.createDataFrame([(1,), (2,), (None,), (0,), (3,)], "d int")
    got = [r["l"] for r in df.select(rules.direction_label(F.col("d")).alias("l")).collect()]
    assert got == ["Northbound / Eastbound", "Southbound / Westbound", None, None, None]


def test_freshness_boundaries_to_the_microsecond(spark):
    seen = dt.datetime(2026, 1, 1, 0, 0, 0)
    rows = [(seen + dt.timedelta(seconds=s),) for s in (10, 90, 45, 45.5, -5)]
    df = spark.createDataFrame(rows, "as_of timestamp").select(
        rules.freshness_status(F.col("as_of"), F.lit(seen).cast("timestamp"), 45).alias("f")
    )
    assert [r["f"] for r in df.collect()] == ["fresh", "stale", "fresh", "stale", "fresh"]


def test_parse_instant_forms(spark):
    df = spark.createDataFrame(
        [
            ("2026-05-04T00:15:30+00:00",),
            ("2026-05-04T00:15:30Z",),
            ("2026-05-04T00:15:30.123456-05:00",),
            ("2026-05-04T00:15:30",),
            ("2026-13-04T00:15:30Z",),
            ("yesterday",),
            (None,),
        ],
        "t string",
    )
    got = [r["v"] for r in df.select(F.unix_micros(parse_instant(F.col("t"))).alias("v")).collect()]
    base = int(dt.datetime(2026, 5, 4, 0, 15, 30, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert got == [base, base, base + 5 * 3600 * 1_000_000 + 123456, base, None, None, None]


def test_iso_text_omits_zero_fraction(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2026, 3, 2, 5, 0, 1, 268782),), (dt.datetime(2026, 3, 2, 5, 0, 1),)], "t timestamp"
    )
    got = [r["v"] for r in df.select(iso_utc_text(F.col("t")).alias("v")).collect()]
    assert got == ["2026-03-02T05:00:01.268782+00:00", "2026-03-02T05:00:01+00:00"]


def test_integer_fields_take_digits_only(spark):
    df = spark.createDataFrame(
        [('{"a": 12}',), ('{"a": "12"}',), ('{"a": 12.5}',), ('{"a": " 12"}',), ('{"a": "x"}',), ('{"a": null}',), ("{}",)],
        "j string",
    )
    got = [r["v"] for r in df.select(J.int_field(J.parse("j"), "a").alias("v")).collect()]
    assert got == [12, 12, None, None, None, None, None]


def test_rounding_halves_away_from_zero(spark):
    df = spark.createDataFrame([(8.5,), (-0.5,), (8.49,), (2.5,)], "x double")
    assert [r["v"] for r in df.select(round_half_away(F.col("x")).alias("v")).collect()] == [9, -1, 8, 3]


def test_percent_text_rounds_half_to_even(spark):
    df = spark.createDataFrame([(1, 16), (1, 8), (0, 5), (2, 3)], "s int, n int")
    got = [r["v"] for r in df.select(rules.percent_text(F.col("s").cast("double"), F.col("n").cast("double")).alias("v")).collect()]
    assert got == ["6.2%", "12.5%", "0.0%", "66.7%"]
