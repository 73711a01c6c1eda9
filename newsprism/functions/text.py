"""Text column functions, all evaluated in the JVM.

A token is a maximal run of Unicode letters and digits; every other character
separates tokens.  Matching against term tables uses the Unicode lower case of
each token, while outputs keep the text's own spelling.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximal runs of Unicode letters (\p{L}) and digits (\p{N}).
TOKEN_PATTERN = r"[\p{L}\p{N}]+"
# Matches a string made only of letters and digits, i.e. exactly one token.
SINGLE_TOKEN_PATTERN = r"^[\p{L}\p{N}]+$"
# Matches a string holding at least one letter or digit.
HAS_TOKEN_PATTERN = r"[\p{L}\p{N}]"

LIST_SEPARATOR = ", "
FILLER = "None"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: Column | str) -> Column:
    """Tokens of a text in order, spelled as written; NULL for NULL text."""
    return F.regexp_extract_all(_col(text), F.lit(TOKEN_PATTERN), 0)


def lower_tokens(text: Column | str) -> Column:
    """Tokens of a text, each in Unicode lower case."""
    return F.transform(tokens(text), lambda t: F.lower(t))


def join_distinct(values: Column | str) -> Column:
    """Distinct non-NULL strings of an array, sorted in binary order, joined with ', '.

    NULL or empty input gives ''.  A value that itself contains ', ' is kept whole.
    """
    arr = F.filter(_col(values), lambda v: v.isNotNull())
    return F.coalesce(F.array_join(F.array_sort(F.array_distinct(arr)), LIST_SEPARATOR), F.lit(""))


def fill_blank(value: Column | str) -> Column:
    """Replace NULL or '' by the literal text 'None'; any other value is kept."""
    c = _col(value)
    return F.when(c.isNull() | (c == F.lit("")), F.lit(FILLER)).otherwise(c)


def bind(value: Column, body) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body`` as a lambda variable.

    Expressions that read one derived value many times (a token array read by
    every n-gram lookup) bind it this way.  Catalyst may inline a column into
    a filter or another projection; a bound value stays a single evaluation
    wherever its expression ends up.
    """
    return F.element_at(F.transform(F.array(value), body), 1)
