"""Byte-pair encoding as a deterministic automaton.

The automaton reads tokens.  It starts with one state that accepts every sequence of base symbols,
and each merge rule (a, b), in order of priority, changes it by one small gadget: after a, the arc b disappears,
because a b is now always written ab; and wherever a could be read while b could follow, there is now an
arc ab, which leads where b led.  In the end exactly one path spells any given word, and its arc labels are
the word's encoding.

A state is known by the last token read.  Copying the arcs of b's state for every merge would
take billions of entries, so a copy is kept as a reference: the state after ab looks as the state after b did when
the rule was applied.  `follows` looks an arc up through those references.

Words are not given in tokens but in symbols.  To read those, the automaton is made deterministic over symbols: a
state then stands for the last token of what was read, and for every arc that has been spelled in part.  Reading a word is one table
look-up per symbol; going back from its end by the length of each state's last token gives the encoding.  The table
is filled where words lead, as most of its states are never needed.

Many words are read side by side, all first symbols, then all second ones: the transitions missing at a place are added together,
with a few array operations instead of a Python loop for each.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterable
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np

NEVER = 1 << 60
NO_TOKEN = -1
KEPT_STATES = 200_000
KEPT_ARCS = 200_000
SYMBOL_BITS = 21  # enough for any character
SIDE_BY_SIDE = 300  # longer words are rare, and read alone
END = "\0"  # byte-level symbols are all printable


@dataclass
class Vocabulary:
    """What a tokenizer file says: token ids, merge rules by priority, special strings, word-end mark."""

    ids: dict[str, int]
    merges: list[tuple[str, str]]
    special: dict[str, int]
    word_end: str

    @classmethod
    def from_json(cls, text: str) -> Vocabulary:
        spec = json.loads(text)
        model, added = spec["model"], spec["added_tokens"]
        if model["type"] != "BPE" or any(t["single_word"] or t["lstrip"] or t["rstrip"] or t["normalized"] for t in added):
            raise ValueError("only BPE vocabularies with plain special tokens are supported")
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        return cls(model["vocab"], merges, {t["content"]: t["id"] for t in added}, model["end_of_word_suffix"] or "")


def byte_symbols() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte.

    Printable Latin-1 characters stand for themselves; the other bytes get the characters from U+0100 on.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(byte if byte in plain else next(spare)) for byte in range(256)]


class BegunArcs:
    """For every state the arcs that have been spelled in part, as pairs (token before, symbols since).

    Texts lead to hundreds of thousands of states, so a state's pairs are packed into 32-bit numbers.
    """

    def __init__(self, beginnings: Iterable[str]):
        self.starts = ["", *beginnings]
        self.places = {start: place for place, start in enumerate(self.starts)}
        self.clear()

    def clear(self) -> None:
        self.packed: list[bytes] = []
        self.numbers: dict[bytes, int] = {}

    def __len__(self) -> int:
        return len(self.packed)

    def __getitem__(self, state: int) -> list[tuple[int, str]]:
        numbers = array("i", self.packed[state])
        return [(before, self.starts[place]) for before, place in zip(numbers[::2], numbers[1::2])]

    def pairs(self, states: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All pairs of some states as columns: which of ``states`` has it, token before, place of its symbols in ``starts``."""
        packed = [self.packed[state] for state in states]
        numbers = np.frombuffer(b"".join(packed), np.int32).astype(np.int64)
        return np.repeat(np.arange(len(states)), [len(pairs) // 8 for pairs in packed]), numbers[::2], numbers[1::2]

    def number(self, packed: bytes) -> int:
        """The state with these pairs; a new one gets the next number."""
        number = self.numbers.setdefault(packed, len(self.packed))
        if number == len(self.packed):
            self.packed.append(packed)
        return number


@dataclass
class MergeAutomaton:
    """The automaton of a vocabulary; states and arcs are token ids."""

    vocabulary: Vocabulary
    tokens: dict[str, int] = field(default_factory=dict)  # spelling -> id, with END for the word-end mark
    beginnings: dict[str, str] = field(default_factory=dict)  # what longer tokens begin with, each string kept once
    removed: dict[tuple[int, int], int] = field(default_factory=dict)  # arc (state, label) -> rule that removed it
    parts: dict[int, tuple[int, int, int]] = field(default_factory=dict)  # token -> (rule that made it, left, right)
    _known: dict[int, bool] = field(default_factory=dict)

    def __post_init__(self) -> None:
        ids = self.vocabulary.ids
        mark = self.vocabulary.word_end
        self.tokens = {t.removesuffix(mark) + END if mark and t.endswith(mark) else t: i for t, i in ids.items()}
        self.beginnings = {start: start for start in {token[:size] for token in self.tokens for size in range(1, len(token))}}
        for rule, (left, right) in enumerate(self.vocabulary.merges):
            self._add_gadget(rule, ids[left], ids[right], ids[left + right])
        self._begun = BegunArcs(self.beginnings)
        self._size = np.zeros(max(self.tokens.values()) + 1, np.int64)
        self._size[list(self.tokens.values())] = list(map(len, self.tokens))
        self._list_spellings()
        self._forget_table()

    def _list_spellings(self) -> None:
        """Sorted columns of what can be spelled: place of all symbols but the last with the last one, token, own place."""
        places = self._begun.places
        spelled = list(self.tokens.keys() | self.beginnings.keys())
        keys = np.array([places[text[:-1]] << SYMBOL_BITS | ord(text[-1]) for text in spelled])
        order = np.argsort(keys)
        self._spelling = keys[order]
        self._spelled_token = np.array([self.tokens.get(text, NO_TOKEN) for text in spelled])[order]
        self._spelled_place = np.array([places.get(text, 0) for text in spelled])[order]

    def _forget_table(self) -> None:
        self._next: dict[int, int] = {}  # state and symbol as one number -> state
        self._last = array("i", [NO_TOKEN])  # last token of what was read
        self._begun.clear()
        self._begun.number(array("i", [NO_TOKEN, 0]).tobytes())

    def _add_gadget(self, rule: int, left: int, right: int, merged: int) -> None:
        self.removed[left, right] = rule
        self.parts[merged] = (rule, left, right)

    def follows(self, state: int, label: int) -> bool:
        """Whether the arc ``label`` leaves the state after token ``state``."""
        key = state << 32 | label
        if key not in self._known:
            if len(self._known) > KEPT_ARCS:
                self._known.clear()
            self._known[key] = self._has_arc(state, label)
        return self._known[key]

    def _has_arc(self, state: int, label: int) -> bool:
        # The arc exists unless a rule removed it, or removed an arc that it or its state was copied from before
        # the copy was made.  At the copying rule itself, the left of two equal merges comes first.
        copied = NEVER
        while True:
            arc, made = label, NEVER
            while True:
                rule = self.removed.get((state, arc), NEVER)
                if rule < copied and rule <= made and rule != NEVER:
                    return False
                if arc not in self.parts:
                    break
                made, arc, _ = self.parts[arc]
            if state not in self.parts:
                return True
            copied, _, state = self.parts[state]

    def _compile(self, transitions: np.ndarray) -> list[int]:
        """Add transitions to the table, each a state and a symbol as one number; returns the states they lead to."""
        owner, before, place = self._begun.pairs((transitions >> SYMBOL_BITS).tolist())
        spelling = place << SYMBOL_BITS | (transitions & (1 << SYMBOL_BITS) - 1)[owner]
        row = np.minimum(np.searchsorted(self._spelling, spelling), len(self._spelling) - 1)
        known = self._spelling[row] == spelling
        owner, before, row = owner[known], before[known], row[known]
        token, place = self._spelled_token[row], self._spelled_place[row]

        # One arc at most can end here, since any text has one encoding.
        ends = np.flatnonzero(token != NO_TOKEN)
        arcs = zip(before[ends].tolist(), token[ends].tolist())
        ends = ends[np.array([state == NO_TOKEN or self.follows(state, label) for state, label in arcs], bool)]
        last = np.full(len(transitions), NO_TOKEN)
        last[owner[ends]] = token[ends]

        begun, ended = np.flatnonzero(place), np.flatnonzero(last != NO_TOKEN)
        owner = np.concatenate([owner[begun], ended])
        order = np.argsort(owner, kind="stable")
        pairs = np.zeros((len(owner), 2), np.int32)
        pairs[:, 0] = np.concatenate([before[begun], last[ended]])[order]
        pairs[:, 1] = np.concatenate([place[begun], np.zeros_like(ended)])[order]
        packed = pairs.tobytes()
        bounds = (8 * np.searchsorted(owner[order], np.arange(len(transitions) + 1))).tolist()
        numbers = [self._begun.number(packed[start:stop]) for start, stop in zip(bounds, bounds[1:])]
        for number, token in zip(numbers, last.tolist()):
            if number == len(self._last):
                self._last.append(token)
        self._next.update(zip(transitions.tolist(), numbers))
        return numbers

    def encode(self, word: str) -> list[int]:
        """Token ids of one pre-split word, given in the vocabulary's symbols."""
        if self.vocabulary.word_end:
            word += END
        if len(self._last) > KEPT_STATES:
            self._forget_table()
        table, state, states = self._next, 0, []
        for symbol in word:
            transition = state << SYMBOL_BITS | ord(symbol)
            following = table.get(transition)
            state = self._compile(np.array([transition]))[0] if following is None else following
            states.append(state)
        path, place = [], len(word)
        while place:
            token = self._last[states[place - 1]]
            if token == NO_TOKEN:
                raise ValueError(f"the vocabulary cannot spell {word[:50]!r}")
            path.append(token)
            place -= int(self._size[token])
        path.reverse()
        return path

    def encode_all(self, words: list[str]) -> list[bytes]:
        """Token ids of many words, for each as the bytes of 32-bit integers."""
        encoded = {word: array("i", self.encode(word)).tobytes() for word in words if len(word) > SIDE_BY_SIDE}
        short = [word for word in words if len(word) <= SIDE_BY_SIDE]
        encoded.update(zip(short, self._encode_side_by_side(short)))
        return [encoded[word] for word in words]

    def _encode_side_by_side(self, words: list[str]) -> list[bytes]:
        if len(self._last) > KEPT_STATES:
            self._forget_table()
        symbols = np.frombuffer("".join(word + END for word in words).encode("utf-32-le"), np.uint32).astype(np.int64)
        sizes = np.array([len(word) + 1 for word in words], np.int64)
        stops = np.cumsum(sizes)
        starts = stops - sizes
        if not self.vocabulary.word_end:
            sizes -= 1
        last = self._read_side_by_side(symbols, starts, sizes)

        is_end = np.zeros(len(symbols), bool)
        begin, place = starts, starts + sizes
        while (unread := place > begin).any():
            begin, place = begin[unread], place[unread]
            tokens = last[place - 1]
            if (tokens == NO_TOKEN).any():
                raise ValueError("the vocabulary cannot spell some of the words")
            is_end[place - 1] = True
            place = place - self._size[tokens]
        encoded = last[is_end].astype(np.int32).tobytes()
        bounds = [0, *(4 * np.cumsum(is_end)[stops - 1]).tolist()]
        return [encoded[start:stop] for start, stop in zip(bounds, bounds[1:])]

    def _read_side_by_side(self, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """For every symbol the last token of its word's encoding up to there."""
        states = np.zeros(len(symbols), np.int64)
        state = np.zeros(len(starts), np.int64)
        for step in range(sizes.max(initial=0)):
            going = np.flatnonzero(sizes > step)
            place = starts[going] + step
            transitions = state[going] << SYMBOL_BITS | symbols[place]
            following = np.fromiter(map(self._next.get, transitions.tolist(), repeat(-1)), np.int64, len(going))
            missing = np.flatnonzero(following < 0)
            if len(missing):
                added, which = np.unique(transitions[missing], return_inverse=True)
                following[missing] = np.array(self._compile(added))[which]
            state[going] = states[place] = following
        return np.frombuffer(self._last, np.int32)[states]
