"""Edge cases of the column functions."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from moatline.functions import jsonbody as J
from moatline.functions.secrets import redact
from moatline.functions.text import WHITESPACE, first_truthy, normalize_ticker, strip_ws
from moatline.operators.universe import unlisted_tickers


def _one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def python_normalize(raw):
    if raw is None:
        return None
    s = raw.strip().upper().replace(".", "-")
    return s or None


def test_whitespace_set_matches_python():
    assert len(WHITESPACE) == 29
    assert all(c.isspace() for c in WHITESPACE)


def test_normalize_ticker_cases(spark):
    rows = [(" brk.b ",), ("a.b.c",), ("\t mmm ",), ("",), ("   ",), (None,), ("BF.B",)]
    got = _one(spark, normalize_ticker("t"), rows, "t string")
    assert got == ["BRK-B", "A-B-C", "MMM", None, None, None, "BF-B"]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("ab.C- \t  x")), max_size=8), min_size=1,
                max_size=10))
def test_normalize_is_python_rule_and_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    once = df.select(normalize_ticker("t").alias("n"))
    twice = once.select(normalize_ticker("n").alias("n2"), "n").collect()
    assert [r["n"] for r in twice] == [python_normalize(v) for v in values]
    assert all(r["n"] == r["n2"] for r in twice)


def test_strip_keeps_case_and_inner_spaces(spark):
    assert _one(spark, strip_ws("t"), [("  Apple  Inc. 　",)], "t string") == ["Apple  Inc."]


@pytest.mark.parametrize("a,b,expected", [(0, 7, 7), (0, None, None), (None, 0, 0), (-1, 7, -1), (5, 7, 5)])
def test_first_truthy_numbers(spark, a, b, expected):
    assert _one(spark, first_truthy("a", "b"), [(a, b)], "a bigint, b bigint") == [expected]


def test_first_truthy_text(spark):
    rows = [("", "x"), ("0", "x"), (" ", "x"), (None, "x"), ("", None)]
    assert _one(spark, first_truthy("a", "b", kind="text"), rows, "a string, b string") == ["x", "0", " ", "x", None]


@pytest.mark.parametrize("status,body,expected", [
    (None, "[1]", "error"),
    (201, "[{}]", "http_error"), (403, "", "http_error"), (500, None, "http_error"),
    (200, None, "empty"), (200, "", "empty"), (200, "[]", "empty"), (200, " { } ", "empty"),
    (200, '""', "empty"), (200, "null", "empty"), (200, "0", "empty"), (200, "-0.0e3", "empty"),
    (200, "false", "empty"), (200, "\n[ ]\t", "empty"),
    (200, '{"error":"x"}', "ok"), (200, "plain text", "ok"), (200, "[{}]", "ok"), (200, "true", "ok"),
    (200, "0.5", "ok"), (200, '"0"', "ok"), (200, "   ", "ok"), (200, "<html>Gateway</html>", "ok"),
])
def test_outcome(spark, status, body, expected):
    got = _one(spark, J.outcome(), [(status, body)], "http_status_code int, body string")
    assert got == [expected]


def test_array_length_and_first_element(spark):
    rows = [("[1,2,3]",), (' [{"a":1},{"a":2}] ',), ('{"a":1}',), ("[",), ("text",), (None,), ("[]",)]
    df = spark.createDataFrame(rows, "body string")
    out = df.select(J.array_length("body").alias("n"),
                    J.whole(J.first_record("body"), "a").alias("a")).collect()
    assert [r["n"] for r in out] == [3, 2, None, None, None, None, 0]
    assert [r["a"] for r in out] == [None, 1, None, None, None, None, None]


def test_typed_getters(spark):
    # Made-up response body exercising every landing type rule.
    body = ('[{"i":1.0E9,"f":10.7,"s":"12","b":true,"n":null,"d":1.2345675,"big":12345678901234567890123,'
            '"date":"2025-02-30","ok_date":"2025-12-31","loose_date":"2025-1-5","fy":2025,"fys":" 2024"}]')
    df = spark.createDataFrame([(body,)], "body string").select(J.first_record("body").alias("e"))
    e = F.col("e")
    r = df.select(
        J.whole(e, "i").alias("i"), J.whole(e, "f").alias("f"), J.whole(e, "s").alias("s"),
        J.whole(e, "b").alias("b"), J.whole(e, "n").alias("n"), J.whole(e, "missing").alias("m"),
        J.decimal(e, "d", 18, 6).alias("d"), J.whole(e, "big").alias("big"),
        J.whole_overflows(e, "big").alias("big_over"), J.whole_overflows(e, "i").alias("i_over"),
        J.iso_date(e, "date").alias("bad_date"), J.iso_date(e, "ok_date").alias("ok_date"),
        J.iso_date(e, "loose_date").alias("loose_date"), J.text(e, "s").alias("text_s"),
        J.text(e, "i").alias("text_i"), J.boolean(e, "b").alias("bool_b"), J.boolean(e, "i").alias("bool_i"),
        J.integer_text(e, "fy").alias("fy"), J.integer_text(e, "fys").alias("fys"),
        J.double(e, "b").alias("double_b")).first()
    assert r["i"] == 1_000_000_000 and r["f"] is None and r["s"] is None and r["b"] is None
    assert r["n"] is None and r["m"] is None
    assert str(r["d"]) == "1.234568"
    assert r["big"] is None and r["big_over"] is True and r["i_over"] is False
    assert r["bad_date"] is None and str(r["ok_date"]) == "2025-12-31" and r["loose_date"] is None
    assert r["text_s"] == "12" and r["text_i"] is None
    assert r["bool_b"] is True and r["bool_i"] is None and r["double_b"] is None
    assert r["fy"] == "2025" and r["fys"] == " 2024"


def test_redaction_law(spark):
    # Made-up keys and URLs.
    rows = [("https://x.test/p?symbol=A&apikey=SECRET1&limit=1", "404 for url: https://x.test/p?apikey=SECRET1"),
            ("https://x.test/p?apikey=K2", "failed (apikey=K2) and again 'apikey=K2' then K2"),
            ("https://x.test/p?symbol=B", None),
            ("https://x.test/p?apikey=", "apikey=&x")]
    df = spark.createDataFrame(rows, "url string, err string")
    out = df.select(redact("url").alias("u"), redact("err", "url").alias("e")).collect()
    assert out[0]["u"] == "https://x.test/p?symbol=A&apikey=***&limit=1"
    assert out[0]["e"] == "404 for url: https://x.test/p?apikey=***"
    assert out[1]["e"] == "failed (apikey=***) and again 'apikey=***' then ***"
    assert out[2]["u"] == "https://x.test/p?symbol=B" and out[2]["e"] is None
    assert out[3]["u"] == "https://x.test/p?apikey=***" and out[3]["e"] == "apikey=***&x"
    for r in out:
        for value in (r["u"], r["e"]):
            assert value is None or ("SECRET1" not in value and "K2" not in value)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(-3, 3)), st.one_of(st.none(), st.integers(-3, 3)),
                          st.one_of(st.none(), st.integers(-3, 3))), min_size=1, max_size=12))
def test_first_truthy_is_python_or(spark, rows):
    df = spark.createDataFrame(rows, "a bigint, b bigint, c bigint")
    got = [r[0] for r in df.select(first_truthy("a", "b", "c")).collect()]
    assert got == [a or b or c for a, b, c in rows]
