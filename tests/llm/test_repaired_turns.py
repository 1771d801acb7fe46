"""Tests for exploding repaired conversations into one row per turn. All turns are synthetic."""

import random

import pytest

from routebook.llm.repair import repair_conversations, explode_repaired_turns
from tests.compare import assert_same_rows
from tests.llm.plain_repair import find_min_cost_repair

SCHEMA = "conv_id long, turn long, role string, text string"


@pytest.mark.parametrize("part_turns", [4096, 3])
def test_turn_renumbering_is_independent_of_chunk_size(spark, part_turns):
    rng, rows, expected = random.Random(2), [], []
    for conv_id, length in [(None, 25), (1, 40), (2, 2), (3, 1)]:
        roles = rng.choices(["system", "user", "assistant"], k=length)
        turns = [
            (role, rng.choice(["", "", "cut", f"{n}."])) for n, role in enumerate(roles)
        ]
        rows += [(conv_id, 10 * n, *turn) for n, turn in enumerate(turns)]
        _, edit_script, repaired = find_min_cost_repair(turns)
        source_turn_numbers = iter(range(0, 10 * length, 10))
        edits = [
            (edit, None if edit == "I" else next(source_turn_numbers))
            for edit in edit_script
        ]
        turns_with_edits = zip(
            repaired, (edit for edit in edits if edit[0] != "D"), strict=True
        )
        expected += [
            (conv_id, n, *turn, *edit)
            for n, (turn, edit) in enumerate(turns_with_edits)
        ]
    df = spark.createDataFrame([*rows, (4, None, None, None)], SCHEMA)
    assert_same_rows(
        explode_repaired_turns(repair_conversations(df, part_turns=part_turns)),
        expected,
    )


def test_empty_table(spark):
    assert (
        explode_repaired_turns(
            repair_conversations(spark.createDataFrame([], SCHEMA))
        ).collect()
        == []
    )
