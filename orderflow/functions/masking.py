"""Email masking for the safe transaction table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderflow.functions.text import _col


def mask_email(c: Column | str) -> Column:
    """Keep two characters of the local part and the whole domain.

    The text is split at the first '@': up to two characters before it, then ``***@``,
    then everything after it. NULL, empty text or text without '@' gives NULL. Case and
    white space are kept. A local part of one or two characters stays fully visible, so
    this is masking for display, not anonymization.
    """
    email = _col(c)
    parts = F.split(email, "@", 2)
    local = F.get(parts, 0)
    domain = F.get(parts, 1)
    return F.when(
        domain.isNotNull(),
        F.concat(F.substring(local, 1, 2), F.lit("***@"), domain),
    )
