"""Column expressions shared by every operator.

Everything here returns a ``pyspark.sql.Column`` made of built-in Spark functions, so it
runs inside whole-stage code generation and never crosses into Python per row.
"""

from orderflow.functions.text import (
    WHITESPACE,
    lower_trimmed,
    strip_whitespace,
    upper_trimmed,
)
from orderflow.functions.parsing import (
    parse_date,
    parse_double,
    parse_int64,
    parse_integral,
)
from orderflow.functions.masking import mask_email
from orderflow.functions.money import line_amount, round_money
from orderflow.functions.json import json_kind, decode_base64_text

__all__ = [
    "WHITESPACE",
    "strip_whitespace",
    "upper_trimmed",
    "lower_trimmed",
    "parse_int64",
    "parse_integral",
    "parse_double",
    "parse_date",
    "mask_email",
    "line_amount",
    "round_money",
    "json_kind",
    "decode_base64_text",
]
