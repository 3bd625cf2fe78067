from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from slotplan.functions.draws import DRAW_SCALE, draw, draw_units, end_weighted_index, uniform_index
from slotplan.functions.parsing import parse_customer_id, parse_flag, product_present
from slotplan.functions.days import recognized_day


def test_customer_id_parsing(spark):
    texts = [
        ("123", 123), (" 123 ", 123), ("00042", 42), ("-7", -7), ("+8", 8), ("123.0", None),
        ("cust 1", None), ("#N/A", None), ("NULL", None), ("", None), (None, None),
        ("9223372036854775807", 9223372036854775807), ("9223372036854775808", None),
        ("-9223372036854775808", -9223372036854775808), ("0000000000000000000000001", 1),
        ("3000000000", 3000000000), ("1 2", None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in texts], "t string")
    got = [r.v for r in df.select(parse_customer_id(F.col("t")).alias("v")).collect()]
    assert got == [v for _, v in texts]


def test_flag_parsing(spark):
    texts = [("1", 1), (" 1", 1), ("1 ", 1), ("01", 1), ("+1", 1), ("0", 0), ("1.0", 0), ("2", 0),
             ("x", 0), ("", 0), (None, 0), ("-1", 0), ("10", 0), ("001", 1)]
    df = spark.createDataFrame([(t,) for t, _ in texts], "t string")
    got = [r.v for r in df.select(parse_flag(F.col("t")).alias("v")).collect()]
    assert got == [v for _, v in texts]


def test_product_presence(spark):
    texts = [("A", True), (" a ", True), ("", False), ("   ", False), (None, False), ("ÅÉ-1", True)]
    df = spark.createDataFrame([(t,) for t, _ in texts], "t string")
    got = [r.v for r in df.select(product_present(F.col("t")).alias("v")).collect()]
    assert got == [v for _, v in texts]


def test_keyed_draws_known_values(spark):
    df = spark.createDataFrame([(42, 505, "A"), (75, 505, "A"), (75, -1071167120, "7")], "s int, c bigint, p string")
    got = df.select(
        draw_units(F.col("s"), F.col("c"), F.col("p")).alias("n"), draw(F.col("s"), F.col("c"), F.col("p")).alias("u")
    ).collect()
    assert [r.n for r in got] == [1624982433918317, 804817454954332, 1463511464667454]
    assert [r.u for r in got] == [0.3608185825495085, 0.17870537382210383, 0.32496482497533874]


@pytest.mark.parametrize("k", [1, 2, 3, 4, 5, 6])
def test_pick_indexes_are_exact(spark, k):
    # Boundary draws where floating point would round across an index change.
    ns = sorted({0, 1, DRAW_SCALE - 1, DRAW_SCALE // 2, DRAW_SCALE // 2 - 1}
                | {(j * DRAW_SCALE) // max(k - 1, 1) + d for j in range(k) for d in (-1, 0, 1)}
                | {(j * DRAW_SCALE) // k + d for j in range(k + 1) for d in (-1, 0, 1)})
    ns = [n for n in ns if 0 <= n < DRAW_SCALE]
    df = spark.createDataFrame([(n, k) for n in ns], "n bigint, k int")
    got = df.select(
        "n", end_weighted_index(F.col("n"), F.col("k")).alias("e"), uniform_index(F.col("n"), F.col("k")).alias("u")
    ).collect()
    for r in got:
        u = Fraction(r.n, DRAW_SCALE)
        assert r.e == int(u * (k - 1) + Fraction(3, 2))
        assert r.u == int(u * k) + 1
        assert 1 <= r.e <= k and 1 <= r.u <= k


def test_day_recognition(spark):
    texts = [("Monday", "Monday"), (" friday ", "Friday"), ("SATURDAY", "Saturday"), ("Sunday", None),
             (None, None), ("Mon", None), ("", None)]
    df = spark.createDataFrame([(t,) for t, _ in texts], "t string")
    got = [r.v for r in df.select(recognized_day(F.col("t")).alias("v")).collect()]
    assert got == [v for _, v in texts]


def test_customer_ids_allow_spaces_around_but_no_other_characters(spark):
    good = {" 12 ": 12, "+007": 7, "-5": -5, "9223372036854775807": 2**63 - 1}
    bad = ["", " ", "+", "-", "1-", "+-1", "1 2", "1.0", "1e3", "1L", "9223372036854775808", "\u0661", *[t for c in "\t\n\r\x00\x1f\x7f" for t in (c + "1", "1" + c)]]
    rows = spark.createDataFrame([(t,) for t in [*good, *bad]], "t string").select("t", parse_customer_id(F.col("t")))
    assert dict(map(tuple, rows.collect())) == good | dict.fromkeys(bad)
