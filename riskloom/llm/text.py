"""NumPy representations of a batch of texts: characters, words and word n-gram fingerprints."""

from collections.abc import Callable, Sequence

import numpy as np

from riskloom.llm.arrays import (
    GOLDEN_GAMMA,
    concat_ranges,
    run_offsets,
    run_sums,
    splitmix64,
)

# Words are delimited by ASCII whitespace.
WHITE_SPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_CODE_POINT_BITS = 21


def run_hashes(code_points: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each consecutive segment of ``code_points``, given the segment ``lengths``."""
    position_encoded = (concat_ranges(0, lengths) << _CODE_POINT_BITS) + code_points
    return run_sums(splitmix64(position_encoded), run_offsets(lengths))


class Characters:
    """A flat code point array for a batch of texts, with a newline before and after each text.

    Null text is treated as empty. Text ``i`` starts at ``offsets[i]``.
    """

    def __init__(self, texts: Sequence[str | None]):
        lines = [text or "" for text in texts]
        joined = "\n".join(["", *lines, ""])
        self.points = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(
            np.intp
        )
        self.offsets = 1 + run_offsets(
            np.array([len(line) + 1 for line in lines], np.int64)
        )
        self._alphabet = np.flatnonzero(np.bincount(self.points))

    def mapped(
        self, function: Callable[[str], object], dtype: type = bool
    ) -> np.ndarray:
        """Map ``function`` over all characters, calling it once per distinct character."""
        table = np.zeros(self._alphabet[-1] + 1, dtype)
        table[self._alphabet] = [
            function(chr(code_point)) for code_point in self._alphabet
        ]
        return table.take(self.points)

    def lower_case(self) -> np.ndarray:
        return self.mapped(lambda character: ord(character.casefold()[0]), np.int32)


class Words:
    """Tokens formed by maximal runs of ``is_word_char``, each hashed from its ``code_points``.

    Words are indexed across the whole batch; the words of text ``i`` start at ``offsets[i]``.
    """

    def __init__(
        self, characters: Characters, is_word_char: np.ndarray, code_points: np.ndarray
    ):
        boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1]) + 1
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.offsets = np.searchsorted(self.starts, characters.offsets)
        self.counts = np.diff(self.offsets)
        self.hashes = run_hashes(code_points[is_word_char], self.ends - self.starts)

    @classmethod
    def as_written(cls, characters: Characters) -> "Words":
        """Tokenise on whitespace without normalisation."""
        is_word_char = characters.mapped(lambda character: character not in WHITE_SPACE)
        return cls(characters, is_word_char, characters.points)

    @classmethod
    def folded(cls, characters: Characters) -> "Words":
        """Tokenise into case-folded alphanumeric words."""
        return cls(characters, characters.mapped(str.isalnum), characters.lower_case())

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def window_starts(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return the start index of every sliding window of ``width`` words within a single text."""
    return concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - width + 1, 0))


class RollingHash:
    """Constant-time fingerprints of word n-grams. Each odd ``base`` defines a different hash."""

    def __init__(self, word_hashes: np.ndarray, base: int = GOLDEN_GAMMA):
        def compute_powers(multiplier: int) -> np.ndarray:
            return np.cumprod(np.full(len(word_hashes), multiplier, np.uint64))

        self._sums = np.zeros(len(word_hashes) + 1, np.uint64)
        np.cumsum(word_hashes * compute_powers(base), out=self._sums[1:])
        self._shifts = compute_powers(pow(base, -1, 1 << 64))

    def of(self, starts: np.ndarray, widths: np.ndarray | int) -> np.ndarray:
        return splitmix64(
            (self._sums[starts + widths] - self._sums[starts]) * self._shifts[starts]
        )
