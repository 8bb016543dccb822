"""Text normalization.

Spark's ``trim`` only removes the ASCII space, so tabs and no-break spaces would survive.
The order feeds carry both, so trimming here removes every Unicode white-space character
from both ends, using ``btrim`` with an explicit character set (code-generated, no regex).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.isspace() accepts: ASCII white space, the four
# information separators, NEL, no-break space and the Unicode space separators.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def upper_trimmed(c: Column | str) -> Column:
    """Trim Unicode white space, then upper-case (country codes)."""
    return F.upper(strip_whitespace(c))


def lower_trimmed(c: Column | str) -> Column:
    """Trim Unicode white space, then lower-case (categories, statuses, emails)."""
    return F.lower(strip_whitespace(c))
