"""A generalized suffix automaton over multiple word sequences (Blumer et al., 1985)."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple


class SuffixAutomaton(NamedTuple):
    """Per-state lists of transitions, suffix links, maximum lengths and smallest document ids."""

    moves: list[dict[bytes, int]]
    link: list[int]
    longest: list[int]
    earliest: list[int]

    @classmethod
    def of(cls, passages: Iterable[tuple[int, Sequence[bytes]]]) -> "SuffixAutomaton":
        """Build an automaton from (document id, words) pairs, which must be sorted by ascending id."""
        automaton = cls([{}], [-1], [0], [0])
        for doc_id, words in passages:
            automaton._add(doc_id, words)
        return automaton

    def matching_statistics(self, words: Iterable[bytes], before: int) -> list[int]:
        """Return the length of the longest match ending at each word.

        Only documents with an id less than ``before`` are considered.
        """
        transitions, suffix_link, max_length, min_doc_id = self
        state, match_length, match_lengths = 0, 0, []
        for word in words:
            while (target := transitions[state].get(word)) is None or min_doc_id[
                target
            ] >= before:
                if not state:
                    break
                state = suffix_link[state]
                match_length = max_length[state]
            else:
                state = target
                match_length += 1
            match_lengths.append(match_length)
        return match_lengths

    def _add(self, doc_id: int, words: Sequence[bytes]) -> None:
        transitions, suffix_link, max_length, min_doc_id = self
        last = 0
        for word in words:
            if word in transitions[last]:
                last = self._exact_state(last, word)
                continue
            state, last = last, len(transitions)
            transitions.append({})
            suffix_link.append(0)
            max_length.append(max_length[state] + 1)
            min_doc_id.append(doc_id)
            while state >= 0 and word not in transitions[state]:
                transitions[state][word] = last
                state = suffix_link[state]
            if state >= 0:
                suffix_link[last] = self._exact_state(state, word)

    def _exact_state(self, state: int, word: bytes) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``word``, cloning if needed."""
        transitions, suffix_link, max_length, min_doc_id = self
        target = transitions[state][word]
        if max_length[target] == max_length[state] + 1:
            return target
        clone = len(transitions)
        transitions.append(transitions[target].copy())
        suffix_link.append(suffix_link[target])
        max_length.append(max_length[state] + 1)
        min_doc_id.append(min_doc_id[target])
        suffix_link[target] = clone
        while state >= 0 and transitions[state][word] == target:
            transitions[state][word] = clone
            state = suffix_link[state]
        return clone
