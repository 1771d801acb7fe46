"""Repair conversation structure with minimum-cost edits, recording an audit trail of the edits.

A conversation of typical length is repaired in a single pass after one shuffle. A longer one is
split into parts, and ``repair_paths`` summarizes each part as a transition matrix. The min-plus
product is associative, so these matrices alone determine the optimal repair's entry and exit state
for every part. The parts are then repaired in parallel, with the same result as a single pass.
"""

import hashlib
import string
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, expr, lit, size

from routebook.functions.expressions import aliased_columns
from routebook.llm import repair_paths as paths
from routebook.llm.conversations import (
    CONVERSATION_KEY,
    colocate_conversation_parts,
    split_by_length,
    union_with_split_flag,
)
from routebook.llm.repair_paths import EditCosts, RepairSolver, Symbol, EditPath
from routebook.operators.generators import generate_rows
from routebook.operators.skew import lookup
from routebook.workspace import materialize, scratch

MAX_TURNS_PER_PART = 4096

COUNT_COLUMNS = ("gaps", *paths.FAULTS, "illegal", "cost")
_COUNTS_SCHEMA = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
REPAIRED_SCHEMA = f"""
    conv_id long, part long, {_COUNTS_SCHEMA}, audit string,
    turns array<struct<turn: long, role: string, text: string, edit: string>>
"""

SENTENCE_TERMINATORS = ".!?"
_VALID_ROLE_PAIRS = {("s", "u"), ("u", "a"), ("a", "u")}

_SORT_COLUMNS = ["turn", "role", "text"]
_PART_KEY = [CONVERSATION_KEY, "part"]
_BOUNDARY_SCHEMA = (
    "struct<entry: int, exit: int, turn_before: long, initial_before: string>"
)
_SUMMARY_SCHEMA = f"""
    {CONVERSATION_KEY} string, part long, last_turn long, last_initial string,
    matrix array<array<struct<end: int, cost: long, rank: int>>>
"""


class _TurnRow(NamedTuple):
    """A conversation turn. ``repeated`` flags a duplicate detected across the whole conversation."""

    turn: int | None
    role: str
    text: str
    repeated: bool = False


class _PartBoundary(NamedTuple):
    """A part's entry and exit states and its preceding row. ``exit`` is None for the last part."""

    entry: int = paths.START
    exit: int | None = None
    turn_before: int | None = None
    initial_before: str | None = None


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    part_turns: int = MAX_TURNS_PER_PART,
) -> DataFrame:
    """Edit rows of ``conv_id``, ``turn``, ``role`` and ``text`` into a valid role sequence.

    A valid sequence is either empty or an optional system turn followed by user/assistant pairs.
    Roles are compared by their first letter. Each row is kept, reassigned the expected role, or
    deleted, and empty turns can be inserted anywhere. Ties between minimum-cost repairs go to the
    lexicographically smallest ``audit``, the sequence of edit codes K, R, D and I.

    A row has at most one fault, checked in this order: ``blank`` if it is all whitespace,
    ``duplicate`` if an earlier row has the same role and text, and ``truncated`` if it does not
    end with a sentence terminator. Blank and duplicate rows are always deleted. ``gaps`` counts
    missing turn numbers and ``illegal`` counts invalid adjacent role pairs, both before the repair.

    Returns the ``REPAIRED_SCHEMA`` columns and ``is_split``, with one row per ``part_turns`` rows
    of a conversation. ``part_turns`` affects only the part boundaries. Inserted turns have a null
    turn number. Null roles and texts are treated as empty, and text length is unlimited. Rows with
    a null id form one conversation. Null turn numbers sort first, ties are ordered by role and
    text, and repeated rows count as duplicates. Other columns are ignored, and empty input returns
    no rows.
    """
    repair_fn = partial(_repair_parts, costs=costs)
    with scratch(turns.sparkSession) as scratch_dir:
        short_df, long_df = split_by_length(
            turns, part_turns, _SORT_COLUMNS, scratch_dir
        )
        if long_df is not None:
            flagged_df = scratch_dir.save(_flag_duplicates(long_df))
            joined_df = lookup(
                flagged_df,
                scratch_dir.save(_compute_part_boundaries(flagged_df, costs)),
                _PART_KEY,
            )
            sorted_df = _repartition_by_part(joined_df).select(
                "conv_id", "part", "course", *_TurnRow._fields
            )
            long_df = materialize(
                generate_rows(sorted_df, repair_fn, REPAIRED_SCHEMA, batch_rows=8)
            )

    sorted_df = short_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", *_SORT_COLUMNS
    )
    unsplit_df = sorted_df.selectExpr(
        "conv_id", "0L AS part", f"cast(NULL AS {_BOUNDARY_SCHEMA})", *_SORT_COLUMNS
    )
    return union_with_split_flag(
        generate_rows(unsplit_df, repair_fn, REPAIRED_SCHEMA, batch_rows=256), long_df
    )


def explode_repaired_turns(repaired_df: DataFrame) -> DataFrame:
    """Explode repaired conversations into one row per turn, ready for formatting.

    ``turn`` is renumbered from 0 across all parts of a conversation. Each row also has the ``edit``
    that produced it and its original number, ``source_turn``. A conversation whose turns were all
    deleted produces no rows.
    """
    offset_expr = "sum(size) OVER (PARTITION BY conv_id ORDER BY part) - size"
    parts_df = repaired_df.withColumn(CONVERSATION_KEY, concat_ws("", "conv_id"))
    split_df = parts_df.filter("is_split")
    offsets_df = split_df.withColumn("size", size("turns")).select(
        *_PART_KEY, *aliased_columns(start=offset_expr)
    )
    unsplit_df = parts_df.filter("NOT is_split").withColumn("start", lit(0))
    return (
        unsplit_df.unionByName(lookup(split_df, offsets_df, _PART_KEY))
        .selectExpr("conv_id", "start", "posexplode(turns) AS (place, own)")
        .select(
            "conv_id",
            *aliased_columns(turn="start + place", role="own.role", text="own.text"),
            *aliased_columns(edit="own.edit", source_turn="own.turn"),
        )
    )


def build_repair_report(repaired_df: DataFrame, conversations: DataFrame) -> DataFrame:
    """Return ``COUNT_COLUMNS``, ``audit`` and ``repaired_sha256`` per ``conv_id`` in ``conversations``.

    The digest covers the repaired turns, formatted as ``role:text`` and joined by newlines. A
    conversation without rows gets zero counts, an empty audit and the digest of the empty string.
    """
    lines_expr = r"array_join(transform(turns, turn -> turn.role || ':' || turn.text), '\n') AS lines"
    parts_df = colocate_conversation_parts(
        repaired_df.selectExpr("* EXCEPT (turns)", lines_expr)
    )
    schema = f"repaired_id long, {_COUNTS_SCHEMA}, audit string, repaired_sha256 string"
    return (
        conversations.select(col("conv_id").cast("long"))
        .distinct()
        .join(
            generate_rows(parts_df, _aggregate_parts, schema),
            expr("conv_id <=> repaired_id"),
            "left",
        )
        .drop("repaired_id")
        .fillna(0, COUNT_COLUMNS)
        .fillna({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})
    )


def _to_symbols(rows: Sequence[_TurnRow]) -> list[Symbol]:
    seen, symbols = set(), []
    for _, role, text, repeated in rows:
        if not (last_char := text.rstrip(string.whitespace)[-1:]):
            fault = paths.BLANK
        elif repeated or (role, text) in seen:
            fault = paths.DUPLICATE
        else:
            fault = None if last_char in SENTENCE_TERMINATORS else paths.TRUNCATED
        seen.add((role, text))
        symbols.append((role[:1], fault))
    return symbols


def _repair_parts(stream: Iterator[tuple], costs: EditCosts) -> Iterator[tuple]:
    solver = RepairSolver(costs)
    for (conv_id, part, boundary), group in groupby(stream, lambda row: row[:3]):
        rows, boundary = [_TurnRow(*row[3:]) for row in group], _PartBoundary(
            **boundary or {}
        )
        symbols = _to_symbols(rows)
        paths_by_state = solver.cross(symbols, boundary.entry)
        best_path = (
            solver.close(paths_by_state)
            if boundary.exit is None
            else paths_by_state[boundary.exit]
        )
        audit = paths.flatten_edits(best_path.edits)

        initials, faults = zip(*symbols)
        turn_numbers = _drop_nulls([boundary.turn_before, *(row.turn for row in rows)])
        gaps = sum(
            max(current - previous - 1, 0)
            for previous, current in pairwise(turn_numbers)
        )
        role_pairs = pairwise(_drop_nulls([boundary.initial_before, *initials]))
        illegal = sum(pair not in _VALID_ROLE_PAIRS for pair in role_pairs)
        counts = gaps, *map(faults.count, paths.FAULTS), illegal, best_path.cost
        yield conv_id, part, *counts, audit, list(
            _apply_edits(rows, audit, boundary.entry)
        )


def _drop_nulls(values: Sequence) -> list:
    return [value for value in values if value is not None]


def _apply_edits(rows: Sequence[_TurnRow], audit: str, state: int) -> Iterator[tuple]:
    row_iter = iter(rows)
    for edit in audit:
        turn, role, text, _ = (
            _TurnRow(None, "", "") if edit == paths.INSERT else next(row_iter)
        )
        if edit != paths.DELETE:
            role = role if edit == paths.KEEP else paths.expected_role(state)
            state = paths.TRANSITIONS[state, role[0]]
            yield turn, role, text, edit


def _flag_duplicates(df: DataFrame) -> DataFrame:
    """Add ``repeated``, true after the first occurrence of a role and text in a conversation."""
    dedup_key = [CONVERSATION_KEY, "digest"]
    df = df.withColumn("digest", expr("unhex(sha2(sha2(role, 256) || text, 256))"))
    rank_bounds_df = df.groupBy(*dedup_key).agg(
        *aliased_columns(first="min(rank)", last="max(rank)")
    )
    return lookup(df, rank_bounds_df.filter("first < last"), dedup_key, "left").select(
        *_PART_KEY,
        "conv_id",
        "rank",
        *_SORT_COLUMNS,
        *aliased_columns(repeated="coalesce(rank > first, false)"),
    )


def _repartition_by_part(df: DataFrame) -> DataFrame:
    return df.repartition(*_PART_KEY).sortWithinPartitions(*_PART_KEY, "rank")


def _compute_part_boundaries(df: DataFrame, costs: EditCosts) -> DataFrame:
    """Compute each part's boundary (``course``). Only part summaries are collected per conversation."""
    sorted_df = _repartition_by_part(df).select(*_PART_KEY, *_TurnRow._fields)
    summaries_df = generate_rows(
        sorted_df, partial(_summarize_parts, costs=costs), _SUMMARY_SCHEMA
    )
    return generate_rows(
        summaries_df.repartition(CONVERSATION_KEY).sortWithinPartitions(*_PART_KEY),
        partial(_chain_summaries, costs=costs),
        f"{CONVERSATION_KEY} string, part long, course {_BOUNDARY_SCHEMA}",
    )


def _summarize_parts(stream: Iterator[tuple], costs: EditCosts) -> Iterator[tuple]:
    solver = RepairSolver(costs)
    for part_key, group in groupby(stream, lambda row: row[:2]):
        rows = [_TurnRow(*row[2:]) for row in group]
        symbols = _to_symbols(rows)
        matrix = [
            [
                (end, path.cost, path.rank)
                for end, path in solver.cross(symbols, entry).items()
            ]
            for entry in paths.STATES
        ]
        yield *part_key, rows[-1].turn, rows[-1].role[:1], matrix


def _chain_summaries(summaries: Iterator[tuple], costs: EditCosts) -> Iterator[tuple]:
    """Find the optimal boundary states, treating each part as one edit coded by its end state."""

    def to_paths(cells: list[dict]) -> paths.PathsByState:
        return {
            cell["end"]: EditPath(cell["cost"], cell["rank"], str(cell["end"]))
            for cell in cells
        }

    for conv_key, parts in groupby(summaries, lambda summary: summary[0]):
        best_paths = paths.initial_paths(paths.START)
        preceding_rows = [(None, None)]
        for _, _, *last_row, matrix in parts:
            best_paths = paths.extend_paths(best_paths, list(map(to_paths, matrix)))
            preceding_rows.append(last_row)
        *exit_states, _ = map(
            int,
            paths.flatten_edits(RepairSolver(costs).close(best_paths).edits).rstrip(
                paths.INSERT
            ),
        )
        for part, states in enumerate(pairwise([paths.START, *exit_states, None])):
            yield conv_key, part, (*states, *preceding_rows[part])


def _aggregate_parts(parts: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, group in groupby(parts, lambda part: part[0]):
        totals, audits, digest, separator = Counter(), [], hashlib.sha256(), ""
        for _, *counts, audit, lines in group:
            totals.update(dict(zip(COUNT_COLUMNS, counts)))
            audits.append(audit)
            if lines:
                digest.update((separator + lines).encode())
                separator = "\n"
        yield conv_id, *(totals[name] for name in COUNT_COLUMNS), "".join(
            audits
        ), digest.hexdigest()
