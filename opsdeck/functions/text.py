"""Text and number rules shared by reports: error classes, rates, names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Client markers of a node fault: error codes matched as plain substrings,
# then words matched ignoring case.
NODE_FAULT_CODES = ["28000", "08001", "08004", "08007", "4060", "927", "08S01", "10054", "258"]
NODE_FAULT_WORDS = ["restore", "broken", "timeout", "readonly"]


def error_class(success: Column | str = "success", error: Column | str = "error") -> Column:
    """'node' or 'logic' for a failure, NULL for a success (loose substring rule)."""
    s = F.col(success) if isinstance(success, str) else success
    e = F.coalesce(F.col(error) if isinstance(error, str) else error, F.lit(""))
    low = F.lower(e)
    hit = F.lit(False)
    for code in NODE_FAULT_CODES:
        hit = hit | F.contains(e, F.lit(code))
    for word in NODE_FAULT_WORDS:
        hit = hit | F.contains(low, F.lit(word))
    return F.when(s, F.lit(None).cast("string")).when(hit, F.lit("node")).otherwise(F.lit("logic"))


def rate_pct(part: Column | str, whole: Column | str) -> Column:
    """100 * part / whole, rounded half up to one decimal in exact integer arithmetic; NULL if whole is 0."""
    p = F.col(part) if isinstance(part, str) else part
    w = F.col(whole) if isinstance(whole, str) else whole
    tenths = (F.lit(2000) * p + w) / (F.lit(2) * w)
    return F.when(w > 0, F.floor(tenths).cast("double") / F.lit(10.0))


def full_name(first: str = "first_name", last: str = "last_name") -> Column:
    """first || ' ' || last; NULL when either part is NULL."""
    return F.concat(F.col(first), F.lit(" "), F.col(last))


def ts_text(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
