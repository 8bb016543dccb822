"""Stored pseudonymization tables.

The email token table is kept in its own (restricted) namespace, apart from the order
tables. Refreshing it appends tokens for new emails only, so every token once issued
stays the same across runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from orderflow.operators.privacy import tokenize_customer_emails
from orderflow.plans.tables import TableSpec, append_rows, ensure_table, read_table

TOKEN_SCHEMA = T.StructType(
    [T.StructField("email", T.StringType()), T.StructField("token", T.StringType())]
)


def token_table(namespace: str = "restricted") -> TableSpec:
    return TableSpec(f"{namespace}.email_tokens", TOKEN_SCHEMA)


def refresh_token_table(cleaned: DataFrame, spec: TableSpec) -> DataFrame:
    """Add tokens for cleaned emails the table lacks; returns the stored table."""
    spark = cleaned.sparkSession
    ensure_table(spark, spec)
    append_rows(tokenize_customer_emails(cleaned, read_table(spark, spec)), spec)
    return read_table(spark, spec)
