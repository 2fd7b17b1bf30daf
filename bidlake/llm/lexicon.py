"""A Levenshtein automaton over a trie of terms, built as words need it."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass
class _Node:
    children: dict[str, int] = field(default_factory=dict)
    term: int = -1


class FuzzyLexicon:
    """Finds the term nearest to a word, within one edit for terms of at least `fuzzy_from` letters.

    An edit is a letter put in, left out or changed, or two neighbours swapped. A term
    that ends in `*` is a stem: any word that begins with it matches. The automaton's states are sets of (trie node, edits, letter still due after a
    swap); each is made once, on first use, so a word takes one lookup per letter.
    """

    def __init__(self, terms: list[str], fuzzy_from: int = 5):
        self.terms, self.fuzzy_from = terms, fuzzy_from
        self.nodes = [_Node()]
        for i, term in enumerate(terms):
            at = 0
            for letter in term.rstrip("*"):
                if letter not in self.nodes[at].children:
                    self.nodes.append(_Node())
                    self.nodes[at].children[letter] = len(self.nodes) - 1
                at = self.nodes[at].children[letter]
            self.nodes[at].term = i
        start = frozenset({(0, 0, "")})
        self.numbers = {start: 0}
        self.states, self.steps = [start], [{}]
        self.ends: list[tuple[int, int] | None] = [None]

    def _step(self, state: int, letter: str) -> int:
        reached = set()
        for node, edits, due in self.states[state]:
            children = self.nodes[node].children
            if due:
                if letter == due:
                    reached.add((node, edits, ""))
                continue
            if letter in children:
                reached.add((children[letter], edits, ""))
            if edits:
                continue
            reached.add((node, 1, ""))  # put in
            for other, child in children.items():
                reached.add((child, 1, ""))  # changed
                after = self.nodes[child].children
                if letter in after:
                    reached.add((after[letter], 1, ""))  # left out
                    reached.add((after[letter], 1, other))  # swapped
        # A term's last letter may be missing altogether.
        for node, edits, due in list(reached):
            if not edits and not due:
                reached.update((child, 1, "") for child in self.nodes[node].children.values()
                               if self.nodes[child].term >= 0)
        found = frozenset(reached)
        if found not in self.numbers:
            self.numbers[found] = len(self.states)
            self.states.append(found)
            self.steps.append({})
            self.ends.append(min(((edits, self.nodes[node].term) for node, edits, due in found
                                  if not due and self.nodes[node].term >= 0 and self._allowed(node, edits)), default=None))
        self.steps[state][letter] = self.numbers[found]
        return self.numbers[found]

    def _allowed(self, node: int, edits: int) -> bool:
        return not edits or len(self.terms[self.nodes[node].term].rstrip("*")) >= self.fuzzy_from

    def find(self, word: str) -> tuple[int, int] | None:
        """(edits, number of the term) of the nearest term, or None."""
        state, stem = 0, None
        for letter in word:
            following = self.steps[state].get(letter)
            state = self._step(state, letter) if following is None else following
            end = self.ends[state]
            if end and self.terms[end[1]].endswith("*") and (stem is None or end < stem):
                stem = end
            if not self.states[state]:
                return stem
        end = self.ends[state]
        return min((x for x in (stem, end) if x), default=None)
