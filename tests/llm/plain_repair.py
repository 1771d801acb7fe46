"""Pure-Python reference implementation of conversation repair, used as a test oracle."""

import hashlib
import heapq
import re
from itertools import pairwise

VALID_ROLE_SEQUENCE = re.compile("(s?(ua)+)?")
VALID_ROLE_PREFIX = re.compile("s?(ua)*u?")


def find_turn_errors(turns):
    """Return the first error for each (role, text) turn, or an empty string if it has none."""
    errors = []
    for index, (role, text) in enumerate(turns):
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        if not non_whitespace:
            errors.append("blank")
        elif (role, text) in turns[:index]:
            errors.append("duplicate")
        else:
            errors.append("" if non_whitespace[-1] in ".!?" else "truncated")
    return errors


def find_min_cost_repair(turns, rerole=2, delete=3, insert=2, truncated=1):
    """Return the cost, edit script and repaired turns of the minimum-cost repair.

    Uses uniform-cost search, breaking ties lexicographically by edit script.
    """
    errors = find_turn_errors(turns)
    queue = [(0, "", 0, "", ())]
    visited = set()
    while True:
        cost, edit_script, index, role_sequence, repaired = heapq.heappop(queue)
        if (index, role_sequence[-1:]) in visited:
            continue
        visited.add((index, role_sequence[-1:]))
        if index == len(turns) and VALID_ROLE_SEQUENCE.fullmatch(role_sequence):
            return cost, edit_script, list(repaired)
        edits = [("I", insert, 0, [(role, "")]) for role in ("user", "assistant")]
        if index < len(turns):
            edits.append(("D", delete, 1, []))
            if errors[index] not in ("blank", "duplicate"):
                penalty, text = (
                    truncated * (errors[index] == "truncated"),
                    turns[index][1],
                )
                edits.append(("K", penalty, 1, [turns[index]]))
                edits += [
                    ("R", rerole + penalty, 1, [(new_role, text)])
                    for new_role in ("user", "assistant")
                ]
        for op_code, edit_cost, num_consumed, added_turns in edits:
            next_sequence = role_sequence + "".join(
                role[:1] or "?" for role, _ in added_turns
            )
            if VALID_ROLE_PREFIX.fullmatch(next_sequence):
                state = index + num_consumed, next_sequence, (*repaired, *added_turns)
                heapq.heappush(queue, (cost + edit_cost, edit_script + op_code, *state))


def report(rows, conv_ids):
    """Yield the expected repair report row for each conversation.

    Input rows are (conversation ID, turn number, role, text). Role and text must be non-null.
    """
    for conv_id in conv_ids:
        conv_rows = [row[1:] for row in rows if row[0] == conv_id]
        conv_rows.sort(key=lambda row: (row[0] is not None, row))
        turn_numbers, turns = {row[0] for row in conv_rows} - {None}, [
            row[1:] for row in conv_rows
        ]
        num_missing = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        error_counts = map(
            find_turn_errors(turns).count, ["blank", "duplicate", "truncated"]
        )
        invalid_transitions = sum(
            a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)
        )
        cost, edit_script, repaired = find_min_cost_repair(turns)
        digest = hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
        yield conv_id, num_missing, *error_counts, invalid_transitions, cost, edit_script, digest
