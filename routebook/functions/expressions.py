"""Helpers for building columns from SQL expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def aliased_columns(**expressions: str) -> list[Column]:
    """Build aliased columns from SQL, as in ``agg(*aliased_columns(trips="count(*)"))``."""
    return [expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]


def fingerprint(*columns: str) -> str:
    """Build an aggregate that computes a 128-bit digest of a group's rows over ``columns``.

    Row hashes are summed, so the digest ignores row order, reflects duplicates and supports
    partial aggregation before the shuffle. Null flags are also hashed, as ``xxhash64`` skips nulls.
    """
    hash_inputs = ", ".join(
        f"{quoted(name)}, isnull({quoted(name)})" for name in columns
    )
    hash_sums = ", ".join(
        f"sum(cast(xxhash64({seed}, {hash_inputs}) AS decimal(28)))" for seed in (1, 2)
    )
    return f"md5(concat_ws(' ', {hash_sums}))"
