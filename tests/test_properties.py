"""Column functions against plain-Python versions of the same rules, on generated values."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sellerlake.functions.codes import canonical_country_code
from sellerlake.functions.dates import carry_month_date
from sellerlake.functions.text import account_name_eu, clean_sku

# Unicode White_Space characters.
WHITE = "\t\n\x0b\x0c\r \x85\xa0 " + "".join(chr(c) for c in range(0x2000, 0x200B)) + "    　"
TEXT = st.text(alphabet=st.sampled_from(list("abAB12-_$@()站德国美" + WHITE)), max_size=12)


def spark_values(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x string")
    return [r[1] for r in df.select("i", fn(F.col("x"))).orderBy("i").collect()]


def python_clean_sku(s):
    if s is None:
        return None
    if "(" in s:
        s = s[:s.index("(")]
    return "".join(ch for ch in s if ch not in WHITE)


def python_name_eu(s):
    if s is None:
        return None
    s = s.strip(WHITE).lower()
    return s[:-1] if s.endswith("站") else s


def python_carry(text):
    if text is None:
        return None
    parts = text.split("-")
    if len(parts) != 3:
        return None
    try:
        y, m, d = (int(p) for p in parts)
    except ValueError:
        return None
    if m < 1:
        return None
    try:
        return dt.date(y + (m - 1) // 12, (m - 1) % 12 + 1, d)
    except ValueError:
        return None


@settings(max_examples=20, deadline=None)
@given(st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=15))
def test_clean_sku_matches_the_rule(spark, values):
    assert spark_values(spark, values, clean_sku) == [python_clean_sku(v) for v in values]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=15))
def test_account_name_matches_the_rule(spark, values):
    assert spark_values(spark, values, account_name_eu) == [python_name_eu(v) for v in values]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.one_of(
    st.none(),
    st.builds(lambda y, m, d: f"{y}-{m}-{d}", st.integers(1990, 2030), st.integers(-2, 40), st.integers(0, 32)),
    st.text(alphabet="0123456789-x", max_size=8)), min_size=1, max_size=15))
def test_month_carry_matches_the_rule(spark, values):
    assert spark_values(spark, values, carry_month_date) == [python_carry(v) for v in values]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.sampled_from(["uk", "Us", "east", "SyD", "de", "cs", "zh", "po", "st", "sp", "xx"]), min_size=1,
                max_size=8), st.sampled_from(["", " ", "　", "\t "]))
def test_country_code_ignores_case_and_surrounding_space(spark, codes, pad):
    plain = spark_values(spark, [c.upper() for c in codes], canonical_country_code)
    padded = spark_values(spark, [pad + c.lower() + pad for c in codes], canonical_country_code)
    assert plain == padded


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.one_of(st.none(), st.integers(-3, 3)),
                          st.one_of(st.none(), st.integers(0, 5))), min_size=1, max_size=25),
       st.sampled_from(["asc", "desc"]))
def test_first_per_key_matches_sorting(spark, rows, direction):
    from sellerlake.operators.relational import first_per_key
    df = spark.createDataFrame(rows, "k string, r int, v int")
    got = {row.k: (row.r, row.v) for row in first_per_key(df, ["k"], [("r", direction)]).collect()}
    sign = 1 if direction == "asc" else -1

    def order(t):
        # Nulls last in the order column; the remaining column breaks ties with nulls first,
        # in the same direction as the order column.
        _, r, v = t
        tie = (0, 0) if v is None else (1, sign * v)
        return (r is None, 0 if r is None else sign * r, tie if sign == 1 else (-tie[0], tie[1]))

    want = {}
    for k in {t[0] for t in rows}:
        best = sorted((t for t in rows if t[0] == k), key=order)[0]
        want[k] = (best[1], best[2])
    assert got == want
