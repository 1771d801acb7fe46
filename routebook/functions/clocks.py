"""SQL expressions for timetable clock times, time bands and dates."""

from collections.abc import Sequence

# The largest parseable time is 99:99, which bounds the number of distinct minutes. A group
# aggregated to one row per minute is therefore small, regardless of its number of trips.
CLOCK_MINUTES_LIMIT = 99 * 60 + 99 + 1

# The four time bands of a service day, and the start minutes of the last three.
TIME_BANDS = ("morning", "day", "evening", "night")
BAND_EDGES = (600, 960, 1200)


def parse_clock_minutes(time_expr: str) -> str:
    """Parse a string starting with ``H:MM`` or ``HH:MM`` into minutes since the service day began.

    Leading spaces are allowed, seconds are dropped and hours may exceed 23, so ``24:30:59`` is
    1470. Any other string yields null.
    """
    hours = f"int(substring_index({time_expr}, ':', 1))"
    minutes = f"int(substring({time_expr}, instr({time_expr}, ':') + 1, 2))"
    return f"if({time_expr} RLIKE '^ *[0-9][0-9]?:[0-9][0-9]', 60 * {hours} + {minutes}, NULL)"


def time_band(minute: str, edges: Sequence[int] = BAND_EDGES) -> str:
    """Map a minute to its time band, preserving nulls. ``00:30`` is morning, ``24:30`` is night."""
    day_start, evening_start, night_start = edges
    return f"""CASE WHEN {minute} < {day_start} THEN 'morning'
                    WHEN {minute} < {evening_start} THEN 'day'
                    WHEN {minute} < {night_start} THEN 'evening'
                    WHEN {minute} >= {night_start} THEN 'night' END"""


def parse_compact_date(text: str) -> str:
    """Parse a date in strict ``YYYYMMDD`` format. Invalid dates yield null."""
    iso_date = f"regexp_replace({text}, '(....)(..)(..)', '$1-$2-$3')"
    return rf"if({text} RLIKE r'^(?!0000)[0-9]{{8}}\z', try_cast({iso_date} AS date), NULL)"
