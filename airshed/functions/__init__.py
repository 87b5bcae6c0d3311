"""Column expressions shared by the operators.

All helpers build built-in Spark expressions, so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from airshed.functions.expressions import (
    file_name,
    first_failing,
    is_present,
    label2,
    month_abbr,
    nan_to_null,
    normal_uri,
    pearson,
    period_label,
    round2,
    trim_space,
)

__all__ = [
    "file_name",
    "first_failing",
    "is_present",
    "label2",
    "month_abbr",
    "nan_to_null",
    "normal_uri",
    "pearson",
    "period_label",
    "round2",
    "trim_space",
]
