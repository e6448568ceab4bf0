"""Column functions on small hand-made rows, including odd ones (nulls, blanks, Unicode spaces)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from sellerlake.functions.codes import band, canonical_country_code, code_label, sales_market, sales_country_code
from sellerlake.functions.dates import carry_month_date, clipped_days, day_spine, iso_week_label, month_spine
from sellerlake.functions.lookups import CLEARANCE_BANDS, ORDER_STATUS_LABELS, VELOCITY_BANDS
from sellerlake.functions.numbers import count_or_one, effective_profit, numtext_double, preferred_rate, profit_rate
from sellerlake.functions.text import account_name_eu, clean_sku, site_of, split_listing_identifier


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_clean_sku(spark):
    got = one_col(spark, [" AB 12(old) x", "(x)", None, "BN　103745", "A B\tC\n", "Ab(旧款)(2)", "ab"],
                  clean_sku)
    assert got == ["AB12", "", None, "BN103745", "ABC", "Ab", "ab"]


def test_clean_sku_is_idempotent(spark):
    values = [" AB 12(old) x", "x y", "(", "a(b\nc)d"]
    once = one_col(spark, values, clean_sku)
    twice = one_col(spark, once, clean_sku)
    assert once == twice
    assert all("(" not in v and not any(ch.isspace() for ch in v) for v in once)


def test_account_name_and_site(spark):
    got = one_col(spark, ["Shop德国站", "NOVA法国站 ", "　vela英国", "bare", None, "站站"], account_name_eu)
    assert got == ["shop德国", "nova法国", "vela英国", "bare", None, "站"]
    assert one_col(spark, ["shop德国", "bare", None], site_of) == ["德国", "", None]


def test_account_name_ignores_case(spark):
    assert one_col(spark, ["MiXeD美国站"], account_name_eu) == one_col(spark, ["mixed美国站"], account_name_eu)


def test_split_listing_identifier(spark):
    got = one_col(spark, ["acc$ls1$x-B01@S1", "acc$ls1$xB01@S1", "acc$ls1@S1", "no-at", None, "a$$x-@"],
                  split_listing_identifier)
    assert tuple(got[0]) == ("acc$ls1$x-B01", "acc", "S1", "ls1", "B01")
    assert all(tuple(r) == (None,) * 5 for r in got[1:5])
    assert tuple(got[5]) == ("a$$x-", "a", "", "", "")


def test_carry_month_date(spark):
    got = one_col(spark, ["2023-13-01", "2023-24-01", "2023-02-30", "2023-00-05", "2023-1", None, "x-1-1",
                          "2020-02-29", "2019-14-29"], carry_month_date)
    assert got == [dt.date(2024, 1, 1), dt.date(2024, 12, 1), None, None, None, None, None, dt.date(2020, 2, 29),
                   dt.date(2020, 2, 29)]


def test_iso_week_label(spark):
    got = one_col(spark, [dt.datetime(2024, 12, 30), dt.datetime(2023, 1, 1, 12), None], iso_week_label,
                  "timestamp_ntz")
    assert got == ["2025-01", "2022-52", None]


def test_day_and_month_spines(spark):
    df = spark.createDataFrame([(dt.date(2024, 2, 28), dt.date(2024, 3, 1)), (dt.date(2024, 5, 5), dt.date(2024, 5, 5)),
                                (dt.date(2024, 6, 1), dt.date(2024, 8, 5)), (dt.date(2024, 6, 1), dt.date(2024, 6, 20)),
                                (dt.date(2024, 7, 9), dt.date(2024, 6, 1))], "a date, b date")
    days = [r[0] for r in df.select(day_spine(F.col("a"), F.col("b"))).collect()]
    assert days[0] == [dt.date(2024, 2, 28), dt.date(2024, 2, 29)]
    assert days[1] == [] and days[4] == []
    months = [r[0] for r in df.select(month_spine(F.col("a"), F.col("b"))).collect()]
    assert months[2] == [dt.date(2024, 6, 1), dt.date(2024, 7, 1)]
    assert months[3] == [dt.date(2024, 6, 1)]
    assert months[4] == [dt.date(2024, 7, 1)]
    inclusive = [r[0] for r in df.select(month_spine(F.col("a"), F.col("b"), include_end=True)).collect()]
    assert inclusive[2] == [dt.date(2024, 6, 1), dt.date(2024, 7, 1), dt.date(2024, 8, 1)]


def test_clipped_days_example(spark):
    # Window June 2024; periods 05-20 to 06-11 and 06-25 to an open end give 10 + 6 days.
    df = spark.createDataFrame([(dt.date(2024, 5, 20), dt.date(2024, 6, 11)), (dt.date(2024, 6, 25), None),
                                (dt.date(2024, 8, 1), None)], "s date, e date")
    got = [r[0] for r in df.select(clipped_days(F.col("s"), F.col("e"), "2024-06-01", "2024-07-01")).collect()]
    assert got == [10, 6, 0]
    assert one_col(spark, [16], lambda c: band(c, CLEARANCE_BANDS), "int") == ["F 15--20"]


def test_effective_profit_and_rate(spark):
    df = spark.createDataFrame([("0", None, None, "0"), ("5", "20", "7", "100"), ("", "3", "4", None),
                                (" 5.5 ", None, "9", "10")], "fee string, actual string, profit string, price string")
    price = F.coalesce(F.col("price").try_cast("decimal(18,4)"), F.lit(0).cast("decimal(18,4)"))
    rows = df.select(effective_profit("fee", "actual", "profit").alias("p"), price.alias("t")) \
        .select("p", profit_rate(F.col("p"), F.col("t")).alias("r")).collect()
    assert [(r.p, r.r) for r in rows] == [(Decimal("0.0000"), 0.0), (Decimal("20.0000"), 0.2),
                                          (Decimal("4.0000"), 0.0), (Decimal("0.0000"), 0.0)]


def test_preferred_rate_falls_back_on_any_zero(spark):
    df = spark.createDataFrame([("0.3", "0.1"), ("0", "0.1"), ("0.00", "0.1"), ("-0", "0.2"), (None, None),
                                ("abc", "0.5"), (" ", "0.6")], "a string, e string")
    got = [r[0] for r in df.select(preferred_rate("a", "e")).collect()]
    assert got == [0.3, 0.1, 0.1, 0.2, None, 0.5, 0.6]


def test_count_or_one(spark):
    assert one_col(spark, ["100.0", "1.5", "NaN"], count_or_one) == [100, 1, 1]
    assert one_col(spark, ["100", "0", "无", "", None, " 7 "], count_or_one) == [100, 1, 1, 1, 1, 7]


def test_code_labels_and_bands(spark):
    assert one_col(spark, [30, 80, 99, None], lambda c: code_label(c, ORDER_STATUS_LABELS), "int") == [
        "normal", "cancelled", "99", None]
    assert one_col(spark, [0.0, 0.99, 1.0, 9.99, 10.0, -1.0], lambda c: band(c, VELOCITY_BANDS), "double") == [
        "A.[0-1)", "A.[0-1)", "B.[1-2)", "D.[4-10)", "E.10+", None]
    assert one_col(spark, [0.0, 1.0], lambda c: band(c, VELOCITY_BANDS, closed="right"), "double") == [None, "A.[0-1)"]


def test_country_codes(spark):
    got = one_col(spark, [" uk ", "east", "SYD", "　de", "", None, "zz"], canonical_country_code)
    assert got == ["GB", "US", "AU", "DE", None, None, "ZZ"]
    markets = one_col(spark, ["east", "uk", "CZ", "nz", " DE", None], lambda c: sales_market(sales_country_code(c)))
    assert markets == ["US", "GB", "欧洲", "澳洲", " DE", None]


def test_format_timestamps_touches_only_timestamp_columns(spark):
    from sellerlake.functions.dates import format_timestamps
    df = spark.createDataFrame([(dt.datetime(2024, 1, 2, 3, 4, 5), dt.date(2024, 1, 2), 7, None)],
                               "t timestamp_ntz, d date, n int, u timestamp_ntz")
    row = format_timestamps(df).collect()[0]
    assert (row.t, row.d, row.n, row.u) == ("2024-01-02 03:04:05", dt.date(2024, 1, 2), 7, None)
    assert dict(format_timestamps(df, "yyyy-MM").dtypes)["t"] == "string"


def test_rates_that_are_no_numbers_are_null(spark):
    assert one_col(spark, ["NaN", "5d", "Infinity", " 0.25 ", "-1e-2"], numtext_double) == [None, None, None, 0.25, -0.01]
