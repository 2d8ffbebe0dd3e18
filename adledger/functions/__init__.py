"""Column expressions shared by the models.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from adledger.functions.calendar import extract_date, month_start, week_start
from adledger.functions.keys import surrogate_key
from adledger.functions.money import (
    MONEY,
    RATE,
    exact_money,
    exact_quantity,
    micros_to_units,
    round_half_away,
    round_money,
    safe_divide,
)

__all__ = [
    "MONEY",
    "RATE",
    "exact_money",
    "exact_quantity",
    "extract_date",
    "micros_to_units",
    "month_start",
    "round_half_away",
    "round_money",
    "safe_divide",
    "surrogate_key",
    "week_start",
]
