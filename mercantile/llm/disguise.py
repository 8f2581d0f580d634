"""Plain words behind disguised spelling, found by a noisy-channel search.

Writers hide words behind look-alike characters (``m0r0n``), separators
(``t r a s h``, ``s-c-u-m``) and repetition (``cloooown``).  A disguised word
is read as the noisy output of a channel: every character opens the letters it
may stand for, separators vanish, and a repeat may vanish at a price.  The Viterbi path
through this lattice under a letter model of the whole corpus is the restored word.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Collection
from functools import lru_cache

import numpy as np

#: Letters that a character may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "(": "c",
}
SEPARATORS = ".-_*~'"

#: Letter classes: 0 is whatever ends a word, a-z have their own, all other letters share the rest.
CLASSES = 32
#: The model counts runs of four letters, at most CLASSES**4 different ones.
GRAMS = CLASSES**4
_CONTEXT = CLASSES**3
#: Price of dropping a repeated character, in nats.
_REPEAT_COST = 1.0

_PUNCTUATION = ".,;:!?\"'()"
_SPACED = re.compile(r"(?<!\S)(?:[^\W_]|[@$!|+€(])(?:[ .*_~-](?:[^\W_]|[@$!|+€(])){3,}(?!\S)")
_SIGN = re.compile(r"[\d@$!|+€(.\-_*~']")
_TWO_LETTERS = re.compile(r"[^\W\d_][\W\d_]*[^\W\d_]")
_LONG_REPEAT = re.compile(r"(.)\1\1+", re.DOTALL)

PREFIXES = (4, 5, 6, 8)


def letter_class(letter: str) -> int:
    """Class of a lower-case letter in the model."""
    point = ord(letter)
    return point - 96 if 97 <= point <= 122 else 27 + point % (CLASSES - 27)


def _class_table() -> np.ndarray:
    """Letter class by code point, for scripts up to U+1FFF; letters beyond them end a word."""
    table = np.zeros(0x110000, np.uint8)
    for point in range(0x30, 0x2000):
        if chr(point).isalpha():
            table[point] = letter_class(chr(point).lower()[0])
    return table


class GramCounter:
    """Counts runs of four letters; runs begin anew with every word."""

    def __init__(self) -> None:
        self.classes = _class_table()

    def count(self, text: str) -> np.ndarray:
        """Number of each run in a text, by run number."""
        points = np.frombuffer(f"   {text} ".encode("utf-32-le", "replace"), np.uint32)
        seen = self.classes[points].astype(np.int32)
        far, mid, near, last = seen[:-3], seen[1:-2], seen[2:-1], seen[3:]
        mid = mid * (near > 0)
        far = far * (mid > 0)
        runs = ((far * CLASSES + mid) * CLASSES + near) * CLASSES + last
        return np.bincount(runs[runs > 0], minlength=GRAMS)


def letter_costs(counts: np.ndarray) -> array:
    """Cost in nats of each letter after the three before it; rare contexts lean on shorter ones."""
    grams = counts.reshape((CLASSES,) * 4).astype(np.float64)
    likely = np.full(CLASSES, 1.0 / CLASSES)
    for longer in (grams.sum((0, 1, 2)), grams.sum((0, 1)), grams.sum(0), grams):
        likely = (longer + 2 * likely) / (longer.sum(-1, keepdims=True) + 2)
    return array("f", (-np.log(likely)).astype(np.float32).tobytes())


class Reader:
    """Finds the features of a text: beginnings of its plain and restored words, and whole words marked by a closing ``$``."""

    def __init__(self, costs: array, known: Collection[str] | None = None):
        """With ``known``, only features contained in it are reported."""
        self.costs = costs
        self.known = known
        self.starts = None if known is None else {x[:3] for x in known}
        self.of_word = lru_cache(maxsize=50_000)(self._of_word)

    def restore(self, word: str) -> str:
        """The likeliest plain word behind a disguised one; three or more equal characters count as two."""
        word = _LONG_REPEAT.sub(r"\1\1", word)
        best: dict[int, tuple] = {0: (0.0, None)}  # by the classes of the last three letters: cost and a chain of letters
        previous, before = "", ""
        for c in word:
            letters = c if c.isalpha() else LOOKALIKES.get(c, "")
            reached: dict[int, tuple] = dict(best) if not letters or c in SEPARATORS else {}
            for context, (cost, chain) in best.items():
                if c == previous and chain and chain[1] in before:
                    reached[context] = min(reached.get(context, (float("inf"),)), (cost + _REPEAT_COST, chain), key=lambda x: x[0])
                for letter in letters:
                    run = context * CLASSES + letter_class(letter)
                    step = cost + self.costs[run]
                    if step < reached.get(run % _CONTEXT, (float("inf"),))[0]:
                        reached[run % _CONTEXT] = (step, (chain, letter))
            best, previous, before = reached, c, letters
        chain = min(((cost + self.costs[context * CLASSES], context, chain) for context, (cost, chain) in best.items()), key=lambda x: x[:2])[2]
        found = []
        while chain:
            chain, letter = chain
            found.append(letter)
        return "".join(reversed(found))

    def plain(self, word: str) -> tuple[str, ...]:
        """A lower-case word without outer punctuation, and its restored form if it looks disguised.

        Both count, so a wrong guess hides nothing.
        """
        bare = word.strip(_PUNCTUATION)
        whole = word.rstrip(_PUNCTUATION).lstrip(".,;:?\"'(")
        if whole.isalpha():
            disguised = _LONG_REPEAT.search(whole)
        else:
            disguised = _TWO_LETTERS.search(whole) and (_SIGN.search(whole) or _LONG_REPEAT.search(whole))
        return (bare, self.restore(whole)) if disguised else (bare,)

    def _known_of(self, plain: str) -> list[str]:
        if len(plain) < 3:
            return []
        found = [plain + "$", *(plain[:n] for n in PREFIXES if len(plain) >= n)]
        return found if self.known is None else [x for x in found if x in self.known]

    def _of_word(self, word: str) -> tuple[str, ...]:
        return tuple(x for plain in self.plain(word) for x in self._known_of(plain))

    def features(self, text: str) -> set[str]:
        """Distinct features of a whole text."""
        text = text.lower()
        found: set[str] = set()
        for word in set(text.split()):
            if self.starts is None or word[:3] in self.starts or not word.isalpha() or _LONG_REPEAT.search(word):
                found.update(self.of_word(word))
        for spaced in _SPACED.findall(text):
            found.update(self._known_of(self.restore(spaced.replace(" ", ""))))
        return found
