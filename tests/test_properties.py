"""Property tests: the date parser and standardiser against plain-Python rules on generated text."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from parcel_audit.functions.amounts import parse_amount
from parcel_audit.functions.dates import parse_mixed_date, standardize_date

from . import brute_force as bf

PAD = st.sampled_from(["", " ", "  ", "\t", " \t"])


@st.composite
def date_texts(draw):
    y = draw(st.integers(min_value=0, max_value=12000))
    m = draw(st.integers(min_value=0, max_value=13))
    d = draw(st.integers(min_value=0, max_value=32))
    form = draw(st.sampled_from(["iso", "iso_pad", "us", "us_pad", "slash_iso", "compact", "two_digit", "junk"]))
    text = {
        "iso": f"{y}-{m}-{d}", "iso_pad": f"{y:04d}-{m:02d}-{d:02d}", "us": f"{m}/{d}/{y}",
        "us_pad": f"{m:02d}/{d:02d}/{y:04d}", "slash_iso": f"{y:04d}/{m}/{d}",
        "compact": f"{y:04d}{m:02d}{d:02d}", "two_digit": f"{m}/{d}/{y % 100}",
        "junk": draw(st.text(alphabet="0123456789-/ .aZ", max_size=12)),
    }[form]
    return draw(PAD) + text + draw(PAD)


def _python_standardize(s):
    if s is None:
        return None
    d = bf.parse_date(s)
    if d is None:
        t = s.strip(bf.WS)
        import re
        try:
            if re.fullmatch(r"\d{4}/\d{1,2}/\d{1,2}", t):
                y, m, dd = t.split("/")
                d = dt.date(int(y), int(m), int(dd))
            elif re.fullmatch(r"\d{8}", t):
                d = dt.date(int(t[:4]), int(t[4:6]), int(t[6:]))
        except ValueError:
            d = None
    return d.isoformat() if d else s


SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(date_texts(), min_size=1, max_size=300))
def test_parse_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = df.select("s", parse_mixed_date("s").alias("d")).collect()
    for r in got:
        expected = bf.parse_date(r["s"])
        if expected is not None and expected.year < 1:
            expected = None
        assert r["d"] == expected, r["s"]


@SETTINGS
@given(st.lists(date_texts(), min_size=1, max_size=300))
def test_standardize_matches_python_and_is_idempotent(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select("s", standardize_date("s").alias("once")) \
        .select("s", "once", standardize_date("once").alias("twice")).collect()
    for r in rows:
        assert r["once"] == r["twice"], r["s"]
        assert r["once"] == _python_standardize(r["s"]), r["s"]


@SETTINGS
@given(st.lists(st.one_of(
    st.decimals(min_value=-10**9, max_value=10**9, places=3, allow_nan=False).map(str),
    st.text(alphabet="0123456789.,-+$ eE", max_size=10)), min_size=1, max_size=300))
def test_amounts_match_python(spark, texts):
    import re
    from decimal import Decimal, InvalidOperation

    df = spark.createDataFrame([(t,) for t in texts], "s string")
    for r in df.select("s", parse_amount("s").alias("a")).collect():
        t = r["s"].strip(bf.WS)
        expected = None
        if re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", t):
            try:
                expected = Decimal(t).quantize(Decimal("0.001"), rounding="ROUND_HALF_UP")
            except InvalidOperation:
                expected = None
            if expected is not None and abs(expected) >= Decimal(10) ** 15:
                expected = None
        assert r["a"] == expected, r["s"]
