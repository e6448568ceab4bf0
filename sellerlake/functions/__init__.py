"""Column functions: text, numbers held as text, dates, codes and bands."""

from sellerlake.functions import codes, dates, lookups, numbers, text

__all__ = ["codes", "dates", "lookups", "numbers", "text"]
