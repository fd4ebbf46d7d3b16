"""Reusable Column expressions.  All stay JVM-side and inside codegen."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from haemoflow.functions.text import fold
from haemoflow.policy import GROUP_NAMES

# Leading/trailing white space as a browser's String.trim removes it:
# ASCII controls, no-break and other Unicode space separators, the byte
# order mark and the line/paragraph separators.
WS_CLASS = r"[\t\n\x0B\f\r\x{FEFF}\p{Zs}\x{2028}\x{2029}]"
TRIM_PATTERN = rf"^{WS_CLASS}+|{WS_CLASS}+$"



def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def group_name(code: str | Column) -> Column:
    """Name of a blood group code 1..8; NULL for anything else."""
    c = col(code)
    expr = None
    for i, name in enumerate(GROUP_NAMES, start=1):
        expr = (F.when(c == i, F.lit(name)) if expr is None else expr.when(c == i, F.lit(name)))
    return expr


def trim_ws(c: str | Column) -> Column:
    """Trim leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(col(c), TRIM_PATTERN, "")


def blank_to_null(c: str | Column) -> Column:
    """Trimmed text, NULL when nothing is left."""
    t = trim_ws(c)
    return F.when(F.length(t) > 0, t)


def is_blank(c: str | Column) -> Column:
    """True when NULL or empty after trimming."""
    return col(c).isNull() | (F.length(trim_ws(c)) == 0)


def ci_ai(c: str | Column) -> Column:
    """A case- and accent-insensitive key for the text (spaces count).

    The key is plain folded text (lower case, accents removed), so joins
    and groupings on it stay hash-based; a collated string would sort and
    compare through the collator, several times dearer per row.
    """
    return fold(col(c))


def same_text_ci_ai(a: str | Column, b: str | Column) -> Column:
    return ci_ai(a) == ci_ai(b)


def full_name(first: str | Column = "first_name", last: str | Column = "last_name") -> Column:
    """``first last`` as stored; NULL when either part is NULL."""
    return F.concat(col(first), F.lit(" "), col(last))


def domain_rank(c: str | Column, ordered: Sequence[str]) -> Column:
    """1-based position in ``ordered``; 0 for NULL or values outside it."""
    return F.coalesce(F.array_position(F.array(*[F.lit(v) for v in ordered]), col(c)).cast("int"), F.lit(0))


def urgency_rank(c: str | Column = "urgency") -> Column:
    """Serving order of urgencies: unknown first, then Critical, Urgent, Normal."""
    return domain_rank(c, ("Critical", "Urgent", "Normal"))


def status_rank(c: str | Column = "status") -> Column:
    """Board order of request statuses: unknown first, then the life cycle."""
    return domain_rank(c, ("Pending", "Approved", "Fulfilled", "Rejected"))


def whole_percent(part: str | Column, total: str | Column) -> Column:
    """floor(part / total * 100 + 0.5) in double precision; 0 when total is 0."""
    p, t = col(part), col(total)
    return (
        F.when(t > 0, F.floor(p.cast("double") / t.cast("double") * 100.0 + 0.5))
        .otherwise(F.lit(0))
        .cast("int")
    )


def rate_band(rate: str | Column) -> Column:
    r = col(rate)
    return F.when(r >= 70, "high").when(r >= 40, "medium").otherwise("low")


def zero_pad(c: str | Column, width: int) -> Column:
    """Left-pad a non-negative integer with zeros to at least ``width`` digits.

    Unlike ``lpad``, longer values keep every digit.
    """
    return F.format_string(f"%0{width}d", col(c).cast("long"))


def days_between(later: str | Column, earlier: str | Column) -> Column:
    return F.datediff(col(later), col(earlier))


def age_years(birth: str | Column, as_of) -> Column:
    """Whole years lived: floor(days / 365.25)."""
    return F.floor(F.datediff(F.lit(as_of), col(birth)) / F.lit(365.25)).cast("int")


def sum_or_zero(c: str | Column) -> Column:
    return F.coalesce(F.sum(col(c)), F.lit(0))
