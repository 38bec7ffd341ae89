"""The two email checks: the loose at-sign rule and the strict address pattern."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strict address pattern: ASCII local part, '@', domain, '.', a top-level part of two or more letters.
STRICT_EMAIL_PATTERN = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}$"
# The same pattern as run by Spark: Java's '$' also accepts a final '\r' or U+2028, so the end is
# written as one optional '\n' and then the absolute end of input.
_STRICT_EMAIL_JAVA = STRICT_EMAIL_PATTERN[:-1] + r"\n?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def loose_email(c: Column | str) -> Column:
    """``email LIKE '%@%'``: an ASCII '@' anywhere; NULL for NULL."""
    return _col(c).like("%@%")


def strict_email(c: Column | str) -> Column:
    """Whole value matches the strict pattern (one final newline allowed); FALSE for NULL, never NULL."""
    return F.coalesce(_col(c).rlike(_STRICT_EMAIL_JAVA), F.lit(False))


def email_domain(c: Column | str) -> Column:
    """Lower-cased text after the last ASCII '@' of the trimmed email; NULL when there is no '@'."""
    folded = F.lower(F.trim(_col(c), F.lit(" \t\r\n")))
    return F.when(folded.contains("@"), F.substring_index(folded, "@", -1))
