"""Test the scalar SQL expression helpers."""

from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollcurve.functions import daysets
from rollcurve.functions.sql import date_literal

JAN_4 = "DATE'2021-01-04'"


DATES_NEAR_EPOCH = st.integers(-130, 130).map(
    lambda offset: date(1970, 1, 1) + timedelta(offset)
)


@settings(max_examples=25, deadline=None, derandomize=True)
@given(days=st.sets(DATES_NEAR_EPOCH, min_size=1), start=DATES_NEAR_EPOCH)
def test_day_bitmap_matches_python_set_of_dates(spark, days, start):
    filtered_days_expr = daysets.filter_days_on_or_after("days", date_literal(start))
    result_df = spark.sql(
        f"""
        SELECT {daysets.earliest_day(filtered_days_expr)}, {daysets.count_days(filtered_days_expr)} FROM (
            SELECT collect_list(struct(slice_no, bits)) AS days FROM (
                SELECT {daysets.bitmap_index("day")} AS slice_no, bit_or({daysets.day_bitmask("day")}) AS bits
                FROM VALUES {", ".join(map(date_literal, days))} AS listed(day) GROUP BY 1))"""
    )
    expected_days = [day for day in days if day >= start]
    assert tuple(result_df.first()) == (
        min(expected_days, default=None),
        len(expected_days),
    )
