"""Tests for converting feed values to integer measures."""

import math
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F

from censario.functions.measures import INT_MAX, to_measure


def test_half_up_rounding_is_exact_around_midpoints(spark):
    midpoints = [
        sign * (integer + 0.5)
        for integer in (0, 1, 2, 4095, INT_MAX - 1)
        for sign in (1, -1)
    ]
    values = [
        math.nextafter(mid, target)
        for mid in midpoints
        for target in (-math.inf, mid, math.inf)
    ]
    rounded_df = spark.createDataFrame(pa.table({"x": [*values, None]})).select(
        to_measure("x")
    )
    expected = [
        int(Decimal(value).to_integral_value(ROUND_HALF_UP)) for value in values
    ]
    assert [row[0] for row in rounded_df.collect()] == [*expected, None]


def test_integer_overflow_raises(spark):
    with pytest.raises(ArithmeticException):
        spark.range(1).select(to_measure(F.lit(INT_MAX + 0.5))).collect()
