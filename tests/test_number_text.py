"""Test significant-figure formatting against exact decimal arithmetic."""

from __future__ import annotations

import math
import random
from decimal import ROUND_HALF_UP, Context, Decimal

import pyarrow as pa
import pytest
from fumetrace.operators.rounding import round_report


def generate_test_values() -> list[float]:
    rng = random.Random(3)
    random_values = [
        rng.uniform(-10, 10) * 10.0 ** rng.randint(-12, 12) for _ in range(2000)
    ]
    boundary_values = [
        float(f"{digits}e{exponent}")
        for digits in (1, 125, 995, 9995)
        for exponent in range(-9, 9)
    ]
    return [
        *random_values,
        *boundary_values,
        *(-value for value in boundary_values),
        0.1 + 0.2 - 0.155,
        1.7e308,
        2.5e-310,
    ]


def round_with_spark(spark, values, sig_figs=2) -> list[str | None]:
    df = spark.createDataFrame(pa.table({"x": pa.array(values, pa.float64())}))
    return [row.text for row in round_report(df, {"x": "text"}, sig_figs).collect()]


def round_reference(value: float, sig_figs: int) -> str:
    rounded = Context(sig_figs, ROUND_HALF_UP).create_decimal(Decimal(f"{value:.11e}"))
    if rounded >= 10:
        return str(int(rounded))
    integer_part, _, fractional_part = f"{rounded:f}".partition(".")
    return f"{integer_part}.{fractional_part.rstrip('0') or '0'}"


def test_rounds_to_two_significant_figures(spark):
    cases = {
        0.0: "0",
        9.96: "10",
        1250.0: "1300",
        5.0: "5.0",
        0.5: "0.5",
        0.00001234: "0.000012",
        -123.4: "-120.0",
    }
    cases |= {0.145: "0.15", 0.996: "1.0", None: None, math.inf: None, math.nan: None}
    assert round_with_spark(spark, list(cases)) == list(cases.values())


@pytest.mark.parametrize("figures", [1, 2, 3])
def test_rounding_matches_decimal_reference(spark, figures):
    values = generate_test_values()
    assert round_with_spark(spark, values, figures) == [
        round_reference(value, figures) for value in values
    ]


def test_rejects_zero_significant_figures(spark):
    with pytest.raises(ValueError, match="figures"):
        round_with_spark(spark, [1.0], 0)
