"""Small finite-state transducers over the words of a clause.

A machine reads one symbol at a time and writes one symbol for it.  A symbol
is a kind of word and the marks it has been given so far.  ``compose`` turns
two machines into one that does what the second makes of the first's output.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import cache
from itertools import combinations

Symbol = tuple[str, frozenset[str]]

#: Kinds of words a grammar tells apart.
WORD, NEGATOR, REPORTER, TARGET = "word", "negator", "reporter", "target"
#: Words that only a clause can make an insult or a threat, and words that make it so.
ABUSE, ATTACK, LINK, INTENT = "abuse", "attack", "link", "intent"
INSULT, HINT, THREAT = "insult", "hint", "threat"
SCORED = (INSULT, HINT, THREAT)

NEGATED, REPORTED, TARGETED = "negated", "reported", "targeted"
MARKS = (NEGATED, REPORTED, TARGETED)
MARK_SETS = [frozenset(c) for n in range(len(MARKS) + 1) for c in combinations(MARKS, n)]
ALPHABET: list[Symbol] = [(kind, marks) for kind in (
    WORD, NEGATOR, REPORTER, TARGET, ABUSE, ATTACK, LINK, INTENT, *SCORED) for marks in MARK_SETS]


class Machine:
    """States are numbers, 0 is the start; ``steps`` maps (state, symbol) to (state, symbol)."""

    def __init__(self, steps: dict[tuple[int, Symbol], tuple[int, Symbol]]):
        self.steps = steps

    def run(self, symbols: Iterable[Symbol]) -> list[Symbol]:
        state, out = 0, []
        for symbol in symbols:
            state, written = self.steps[state, symbol]
            out.append(written)
        return out


def marker(opener: str, mark: str, reach: int | None) -> Machine:
    """Marks the scored words that follow an ``opener``, up to ``reach`` words after it (None: to the end)."""
    steps = {}
    for state in range((reach or 1) + 1):
        for kind, marks in ALPHABET:
            after = (reach or 1) if kind == opener else state if reach is None else max(state - 1, 0)
            marked = marks | {mark} if state and kind in SCORED else marks
            steps[state, (kind, marks)] = (after, (kind, marked))
    return Machine(steps)


def recogniser(openers: tuple[str, ...], word: str, becomes: str, reach: int) -> Machine:
    """Turns a kind of word into ``becomes`` up to ``reach`` words after an opener, and into a hint elsewhere."""
    steps = {}
    for state in range(reach + 1):
        for kind, marks in ALPHABET:
            after = reach if kind in openers else max(state - 1, 0)
            steps[state, (kind, marks)] = (after, ((becomes if state else HINT) if kind == word else kind, marks))
    return Machine(steps)


def compose(first: Machine, second: Machine) -> Machine:
    """The machine that feeds what ``first`` writes to ``second``."""
    numbers, steps, open_states = {(0, 0): 0}, {}, [(0, 0)]
    while open_states:
        pair = open_states.pop()
        for symbol in ALPHABET:
            left, between = first.steps[pair[0], symbol]
            right, written = second.steps[pair[1], between]
            if (left, right) not in numbers:
                numbers[left, right] = len(numbers)
                open_states.append((left, right))
            steps[numbers[pair], symbol] = (numbers[left, right], written)
    return Machine(steps)


@cache
def clause_reader() -> Callable[[list[str]], set[Symbol]]:
    """Reads the kinds of a clause's words and returns the scored symbols it holds, with their marks.

    Negation reaches four words ahead, reported speech to the clause's end.
    A target may stand up to six words before or after the word it belongs to.
    An abusive word is an insult up to three words after someone or a linking
    verb ("you stupid", "is such a moron"), and an attack is a threat up to
    four words after an intention ("will surely kill").
    """
    insult = recogniser((TARGET, LINK), ABUSE, INSULT, 3)
    threat = recogniser((INTENT,), ATTACK, THREAT, 4)
    forward = compose(compose(compose(compose(insult, threat), marker(NEGATOR, NEGATED, 4)), marker(REPORTER, REPORTED, None)), marker(TARGET, TARGETED, 6))
    backward = marker(TARGET, TARGETED, 6)

    def read(kinds: list[str]) -> set[Symbol]:
        marked = forward.run((kind, frozenset()) for kind in kinds)
        return {symbol for symbol in backward.run(reversed(marked)) if symbol[0] in SCORED}

    return read
