"""Column expressions: scoring, number parsing and formatting, file-name dates."""

from stockrecon.functions.accuracy import accuracy, round_half_even_1dp

__all__ = ["accuracy", "round_half_even_1dp"]
