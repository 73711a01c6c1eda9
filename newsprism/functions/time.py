"""Publication-time parsing and calendar parts.

A time text is valid when, after trimming white space, it is a date
``yyyy-MM-dd``, optionally followed by ``T`` or one space and a time ``HH:mm``,
``HH:mm:ss`` or ``HH:mm:ss`` with a 1-6 digit fraction, optionally followed by
``Z`` or an offset ``±HH:MM``.  No zone means UTC.  Impossible dates and times
are invalid.  Invalid text parses to NULL instead of failing the job.

Calendar parts are evaluated in the session time zone; jobs pin it to UTC
(see :func:`newsprism.session.use_utc`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsprism.functions.text import bind

# Leading or trailing white space or Unicode separator characters.
_EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"
# Groups: 1 date, 2 hour, 3 minute, 4 second, 5 fraction, 6 zone.
_TIME_TEXT = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]{1,6}))?)?)?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?$"
)
# The six groups separated by '|', which none of them can contain.
_GROUPS = "$1|$2|$3|$4|$5|$6"
_CANONICAL_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(text: Column | str) -> Column:
    """Remove leading and trailing white space."""
    return F.regexp_replace(_col(text), _EDGE_SPACE, "")


def _from_groups(g: Column) -> Column:
    def part(i: int) -> Column:
        return F.nullif(F.element_at(g, i), F.lit(""))

    zone = part(6)
    canonical = F.concat(
        part(1),
        F.lit(" "),
        F.coalesce(part(2), F.lit("00")),
        F.lit(":"),
        F.coalesce(part(3), F.lit("00")),
        F.lit(":"),
        F.coalesce(part(4), F.lit("00")),
        F.lit("."),
        F.rpad(F.coalesce(part(5), F.lit("")), 6, "0"),
        F.when(zone.isNull() | (zone == F.lit("Z")), F.lit("+00:00")).otherwise(zone),
    )
    return F.try_to_timestamp(canonical, F.lit(_CANONICAL_FORMAT))


def parse_timestamp(text: Column | str) -> Column:
    """Parse a publication-time text to a TIMESTAMP instant, NULL when invalid.

    One trim, one match and one group extraction per row: the trimmed text
    and its groups are bound once rather than recomputed per part.
    """

    def parse(s: Column) -> Column:
        groups = F.split(F.regexp_replace(s, _TIME_TEXT, _GROUPS), r"\|", -1)
        return F.when(s.rlike(_TIME_TEXT), bind(groups, _from_groups))

    return bind(trim_space(text), parse)


def date_parts(ts: Column | str) -> dict[str, Column]:
    """Year, month number and first instant of the calendar month of an instant."""
    c = _col(ts)
    return {
        "year": F.year(c),
        "month": F.month(c),
        "month_start": F.date_trunc("month", c),
    }


def month_start(ts: Column | str) -> Column:
    return F.date_trunc("month", _col(ts))
