import pytest
from pyspark.sql.functions import col

from tidelog.functions import times
from tidelog.functions.rows import fingerprint
from tidelog.session import create_local_dataframe

EXPECTED_MONTH_KEYS = {
    0: 197001,
    -1: 196912,
    1_735_735_795: 197001,
    1_706_745_599_999: 202401,
    1_706_745_600_000: 202402,
    1_709_251_199_999: 202402,
}


def test_month_key_returns_utc_month(spark):
    df = create_local_dataframe(
        spark,
        [(None,), *((millis,) for millis in EXPECTED_MONTH_KEYS)],
        "millis bigint",
    )
    actual = dict(df.select("millis", times.month_key(col("millis"))).collect())
    assert actual == {None: 197001, **EXPECTED_MONTH_KEYS}


def test_any_bigint_falls_within_its_month_bounds(spark):
    values = [
        *EXPECTED_MONTH_KEYS,
        1_735_735_795 * 10**6,
        1_735_735_795 * 10**9,
        2**63 - 1,
        -(2**63),
    ]
    df = create_local_dataframe(
        spark, [(millis,) for millis in values], "millis bigint"
    )
    for millis, month in df.select("millis", times.month_key(col("millis"))).collect():
        start, end = times.month_bounds(month)
        assert month == times.month_key_from_millis(millis)
        assert (start is None or start <= millis) and (end is None or millis < end)


def test_month_bounds_rejects_invalid_month():
    with pytest.raises(ValueError):
        times.month_bounds(202513)


@pytest.mark.parametrize("time_type", times.TIME_TYPES)
def test_millis_round_trip_through_each_time_type(spark, time_type):
    round_trip_cols = (
        times.to_millis(times.from_millis(millis, time_type()), time_type())
        for millis in EXPECTED_MONTH_KEYS
    )
    assert list(spark.range(1).select(*round_trip_cols).first()) == list(
        EXPECTED_MONTH_KEYS
    )


def test_fingerprint_distinguishes_similar_rows(spark):
    rows = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("A", None),
        ("a ", None),
        (None, None),
    ]
    fingerprints_df = create_local_dataframe(spark, rows, "x string, y string").select(
        fingerprint(["x", "y"])
    )
    assert fingerprints_df.distinct().count() == len(rows)


def test_fingerprint_normalizes_signed_zero_and_nan(spark):
    df = create_local_dataframe(
        spark, [(0.0,), (-0.0,), (float("nan"),), (-float("nan"),)], "x double"
    )
    assert df.select(fingerprint(["x"])).distinct().count() == 2
