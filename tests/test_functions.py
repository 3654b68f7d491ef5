"""Golden cases of the column functions, and business-day arithmetic against brute force."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from casework.config import DEFAULT
from casework.functions import text, times
from casework.operators import refine


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_plain_text_removes_tags_one_by_one(spark):
    assert one(spark, text.plain_text(F.col("v")), "<p>Hello,</p><p>world</p>") == "Hello world"
    assert one(spark, text.plain_text(F.col("v")), None) == ""
    # Emoji and punctuation go, Latin-1 letters stay.
    assert one(spark, text.plain_text(F.col("v")), "ñandu 😡 &nbsp; pingüim!") == "ñandu nbsp pingüim"


def test_strip_markup_is_literal_and_case_sensitive(spark):
    assert one(spark, text.strip_markup(F.col("v")), "<p>Oi</p>") == "<pOi</p"
    assert one(spark, text.strip_markup(F.col("v")), "<P>Oi</P><BR>fim") == "Oi fim"
    assert one(spark, text.strip_markup(F.col("v")), "NAO INFORMADO") is None


def test_labels(spark):
    assert one(spark, text.title_label(F.col("v")), " SEGUNDA VIA DE BOLETO ") == "Segunda Via De Boleto"
    assert one(spark, text.title_label(F.col("v")), "nip notice") == "NIP Notice"
    assert one(spark, text.title_label(F.col("v")), "gih  internação") == "GIH  Internação"
    assert one(spark, text.title_label(F.col("v")), "nipple care") == "Nipple Care"


def test_keys_and_money(spark):
    assert one(spark, text.strip_zeros(F.col("v")), "000123") == "123"
    assert one(spark, text.strip_zeros(F.col("v")), "0000") == "0"
    assert one(spark, text.pad_key(F.col("v")), "123") == "000000123"
    assert one(spark, text.pad_key(F.col("v")), "1234567890") == "1234567890"
    assert str(one(spark, text.parse_money(F.col("v")), "1.234,56")) == "1234.56"
    assert str(one(spark, text.parse_money(F.col("v")), "00,00")) == "0.00"
    assert one(spark, text.parse_money(F.col("v")), "abc") is None


def test_names_fold(spark):
    assert one(spark, text.fold_name(F.col("v")), " Negociação ") == "NEGOCIACAO"
    assert one(spark, text.fold_name(F.col("v")), "Pingüim Ñandu") == "PINGÜIM ÑANDU"


def test_first_token_and_whole_word(spark):
    assert one(spark, text.first_token(F.col("v")), "  *NIP Care - 1; 2") == "NIP"
    assert one(spark, text.first_token(F.col("v")), "Ouvidoria: x") == "Ouvidoria"
    assert one(spark, text.has_whole_word(F.col("v"), ["BLACK", "ONE"]), "Executivo Black") is True
    assert one(spark, text.has_whole_word(F.col("v"), ["BLACK", "ONE"]), "BLACKSTONE EMPRESARIAL") is False
    assert one(spark, text.has_whole_word(F.col("v"), ["BLACK", "ONE"]), "ONEROSO COLETIVO") is False


def test_deadline_status_examples(spark):
    rows = [("2025-03-12 11:59:00",), ("2025-03-12 12:00:00",), ("2025-03-13 09:00:00",),
            ("2025-03-14 09:00:00",), (None,), ("1900-01-01 00:00:00",)]
    df = spark.createDataFrame(rows, "t string").select(F.col("t").cast("timestamp_ntz").alias("t"))
    got = [r["s"] for r in df.select(times.deadline_status(F.col("t"), DEFAULT).alias("s")).collect()]
    assert got == ["OVERDUE", "DUE_TODAY", "DUE_TOMORROW", "ON_TIME", None, "OVERDUE"]


def test_business_age_examples(spark):
    starts = ["2025-02-28", "2025-03-01", "2025-03-05", "2025-03-11", "2025-03-12", "2025-03-20"]
    df = spark.createDataFrame([(s,) for s in starts], "d string").select(F.col("d").cast("date").alias("d"))
    age = times.business_days_between(F.col("d"), times.today(DEFAULT), DEFAULT)
    assert [r["a"] for r in df.select(age.alias("a")).collect()] == [6, 5, 5, 1, 0, 0]


def _brute_business_days(a: dt.date, b: dt.date, holidays: set[dt.date]) -> int:
    n, d = 0, a
    while d < b:
        if d.weekday() < 5 and d not in holidays:
            n += 1
        d += dt.timedelta(days=1)
    return n


def test_business_days_match_brute_force(spark):
    holidays = {h for year in range(2022, 2033) for h in times.national_holidays(year)}
    base = dt.date(2026, 12, 20)
    pairs = [(base + dt.timedelta(days=i), base + dt.timedelta(days=i + j)) for i in range(0, 500, 7) for j in (-3, 0, 1, 2, 5, 6, 7, 13, 40, 400)]
    df = spark.createDataFrame(pairs, "a date, b date")
    got = df.select("a", "b", times.business_days_between(F.col("a"), F.col("b"), DEFAULT).alias("n")).collect()
    for r in got:
        assert r["n"] == _brute_business_days(r["a"], r["b"], holidays), (r["a"], r["b"])


def test_customer_deadline_examples(spark):
    df = spark.createDataFrame([("2025-03-10",), ("2025-03-11",), ("2025-03-12",)], "d string").select(
        F.col("d").cast("date").alias("d"))
    out = df.select(refine.business_deadline(F.col("d"), DEFAULT).alias("t"),
                    refine.calendar_shift_deadline(F.col("d"), DEFAULT).alias("s")).collect()
    assert [str(r["t"]) for r in out] == ["2025-03-14", "2025-03-17", "2025-03-18"]
    assert [str(r["s"]) for r in out] == ["2025-03-14", "2025-03-16", "2025-03-18"]


def test_movable_holidays_of_any_year(spark):
    assert {y: str(times.easter(y)) for y in (2000, 2008, 2023, 2027, 2030, 2038, 2049)} == {
        2000: "2000-04-23", 2008: "2008-03-23", 2023: "2023-04-09", 2027: "2027-03-28", 2030: "2030-04-21",
        2038: "2038-04-25", 2049: "2049-04-18"}
    days = {dt.date(2027, 2, 8), dt.date(2027, 2, 9), dt.date(2027, 3, 26), dt.date(2027, 5, 27)}
    assert days <= set(times.national_holidays(2027))
    df = spark.createDataFrame([(d,) for d in [*sorted(days), dt.date(2027, 2, 15)]], "d date")
    assert [r[0] for r in df.select(times.is_holiday("d", DEFAULT)).collect()] == [True] * 4 + [False]
    extra = DEFAULT.with_(further_holidays=("2027-02-15",))
    assert all(r[0] for r in df.select(times.is_holiday("d", extra)).collect())


def test_long_customer_deadline(spark):
    df = spark.createDataFrame([(dt.date(2025, 1, 2),)], "d date")
    got = df.select(refine.business_deadline(F.col("d"), DEFAULT.with_(customer_deadline_days=40))).first()[0]
    holidays = set(times.national_holidays(2025))
    assert _brute_business_days(dt.date(2025, 1, 2), got, holidays) == 39 and got.weekday() < 5 and got not in holidays


def test_amounts_and_members(spark):
    # Made-up money texts and members.
    cases = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "case_id long, customer_key string")
    amounts = spark.createDataFrame(
        [(1, "REFUND", "1.234,56"), (1, "REFUND", " 20,00 "), (1, "DISCOUNT", ""), (1, "DISCOUNT_FALLBACK", "5,00"),
         (2, "REFUND_REFERENCE", "NAO INFORMADO"), (2, "INVOICE", "x")], "case_id long, kind string, value string")
    rows = {r.case_id: r for r in refine.case_amounts(cases, amounts).collect()}
    assert (str(rows[1].refund), str(rows[1].discount), str(rows[2].invoice), rows[2].refund_reference) == (
        "1234.56", "5.00", "0.00", None) and len(rows) == 3
    members = spark.createDataFrame(
        [("a", "NAO INFORMADO", "H", "1900-01-01"), ("b", None, None, "2024-05-06")],
        "customer_key string, kinship string, member_type string, left_at string").withColumns({
            "left_at": F.col("left_at").cast("timestamp_ntz"), "joined_at": F.lit(None).cast("timestamp_ntz")})
    got = {r.case_id: (r.kinship, r.left_on) for r in refine.member_details(cases, members).collect()}
    assert got == {1: ("", None), 2: (None, dt.date(2024, 5, 6)), 3: (None, None)}
