"""Layouts that map the fields of a CSV record to table columns.

Readers only split text into the columns ``field_0``, ``field_1`` and so on. A layout specifies
which CSV fields those come from and casts them to their types.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import array_position

from routebook.functions.expressions import aliased_columns
from routebook.functions.numbers import parse_field


@dataclass(frozen=True)
class NamedLayout:
    """Resolve columns by header name and cast them to their declared ``types``.

    For duplicate header names, the first occurrence is used. The ``needed`` columns are required
    and the rest are optional. Missing, empty and unparseable values become null.
    """

    types: Mapping[str, str]
    needed: Sequence[str] = ()

    def missing(self, header: list[str]) -> list[str]:
        """Return the required columns missing from ``header``, sorted."""
        return sorted(set(self.needed) - set(header))

    def locate(self, header: list[str]) -> list[int | None]:
        """Return the position of each column in ``header``, or None where it is missing."""
        return [header.index(name) if name in header else None for name in self.types]

    def locate_in(self, header_col: str) -> list[Column]:
        """Return each column's position in the array column ``header_col``, or -1 if missing."""
        return [array_position(header_col, name).cast("int") - 1 for name in self.types]

    def columns(self) -> list[Column]:
        """Return expressions that parse the extracted fields into typed columns."""
        indexed_types = enumerate(self.types.items())
        return aliased_columns(
            **{
                name: parse_field(f"field_{i}", dtype)
                for i, (name, dtype) in indexed_types
            }
        )


@dataclass(frozen=True)
class PositionalLayout:
    """Ignore the header and select fields at zero-based ``positions`` as unmodified strings."""

    positions: Mapping[str, int]

    def missing(self, header: list[str]) -> list[str]:
        """Return an empty list, since any header is accepted."""
        return []

    def locate(self, header: list[str]) -> list[int | None]:
        """Return the configured positions."""
        return list(self.positions.values())

    def columns(self) -> list[Column]:
        """Return the extracted fields as named string columns."""
        return aliased_columns(
            **{name: f"field_{i}" for i, name in enumerate(self.positions)}
        )


Layout = NamedLayout | PositionalLayout
