"""Column functions: tokens, sets of strings and publication times."""

from newsprism.functions.text import fill_blank, join_distinct, lower_tokens, tokens
from newsprism.functions.time import date_parts, parse_timestamp

__all__ = ["date_parts", "fill_blank", "join_distinct", "lower_tokens", "parse_timestamp", "tokens"]
