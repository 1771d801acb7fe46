"""SQL expressions for parsing, cleaning and rounding numbers."""

# Not a Spark type: accepts the full int range, whereas a feed's "int" is limited to nine digits.
ANY_INT = "any int"

# Accepted number formats in CSV fields: no plus sign, exponent, spaces or decimal comma.
# Counts exported from a spreadsheet or pandas may have a trailing ".0".
NUMBER_PATTERNS = {
    "int": r"^-?[0-9]{1,9}\z",
    ANY_INT: r"^-?[0-9]+\z",
    "bigint": r"^-?[0-9]{1,18}(\.0)?\z",
    "double": r"^-?[0-9]+(\.[0-9]+)?\z",
}


def finite(number: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"if(abs({number}) < double('infinity'), {number}, NULL)"


def is_number(text: str, data_type: str) -> str:
    """Check whether a CSV field matches the ``NUMBER_PATTERNS`` format for ``data_type``."""
    return f"{text} RLIKE r'{NUMBER_PATTERNS[data_type]}'"


def parse_field(text: str, data_type: str) -> str:
    """Parse a CSV field as a string or a number. Empty or malformed values yield null."""
    if data_type == "string":
        return f"nullif({text}, '')"
    cast_exprs = {
        "int": f"int({text})",
        ANY_INT: f"try_cast({text} AS int)",
        "bigint": f"bigint(substring_index({text}, '.', 1))",
        "double": finite(f"double({text})"),
    }
    return f"if({is_number(text, data_type)}, {cast_exprs[data_type]}, NULL)"


def round_scaled(number: str, digits: int) -> str:
    """Scale by a power of ten, round to the nearest integer (half to even) and scale back.

    This matches NumPy and pandas. Spark's ``bround`` uses the decimal representation
    instead, so it rounds 1.015 to 1.02 where this gives 1.01.
    """
    return f"(rint(({number}) * 1e{digits}) / 1e{digits})"
