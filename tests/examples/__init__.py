"""Small test cases with hand-computed results, each named after the query it tests.

Each case returns its input tables and expected rows. Most cover a boundary value, a tie or a null.
"""

from datetime import date


def march(day: int) -> date:
    """Return the given day in March 2024. March 4 is a Monday."""
    return date(2024, 3, day)
