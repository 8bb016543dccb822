"""Observed metrics on classified frames.

``DataFrame.observe`` reports named aggregates (per micro-batch in a stream, through the
query's progress events; per action in batch). The metrics node also keeps the optimizer
from pushing later filters below the classification that produced the observed column,
which would otherwise inline the decoding and parsing into each filter and evaluate them
again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Outcome labels counted by ``observe_outcomes`` (unknown labels are still in ``rows``).
OUTCOMES = [
    "ok",
    "no_data",
    "undecodable",
    "not_json",
    "not_object",
    "missing_fields",
    "bad_value",
    "bad_type",
    "schema_mismatch",
]


def observe_outcomes(df: DataFrame, prefix: str, column: str = "reason") -> DataFrame:
    """Attach metrics: total rows, rows with a non-NULL ``column``, and rows per label."""
    c = F.col(column)
    return df.observe(
        f"{prefix}_{uuid.uuid4().hex[:12]}",
        F.count(F.lit(1)).alias("rows"),
        F.count(c).alias("flagged"),
        *[F.count(F.when(c == label, F.lit(1))).alias(label) for label in OUTCOMES],
    )
