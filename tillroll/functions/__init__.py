"""Column expressions: text tidying, lenient parsing, calendar parts and
rounding of reported figures."""

from tillroll.functions import dates, parse, rounding, text

__all__ = ["dates", "parse", "rounding", "text"]
