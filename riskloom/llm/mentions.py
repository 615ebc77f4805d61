"""Extract candidate PII tokens from a batch of texts and build the token graph for the CRF."""

from collections.abc import Sequence

import numpy as np

from riskloom.llm.arrays import combine, run_offsets, run_starts, run_sums
from riskloom.llm.batches import Texts
from riskloom.llm.skip_chain import TokenGraph
from riskloom.llm.spans import Span
from riskloom.llm.text import Characters, run_hashes

# These characters do not split a token when they appear between two alphanumeric characters.
_TOKEN_CONNECTORS = ".-@_+/'"
# Maximum gap, in characters, for two tokens to count as adjacent.
_CONTEXT_WINDOW = 2
_LOWER, _UPPER, _DIGIT, _DOT, _DASH, _AT, _OTHER = (1 << bit for bit in range(7))


def _character_class(character: str) -> int:
    if character.isalpha():
        return _UPPER if character.isupper() else _LOWER
    if character.isalnum():
        return _DIGIT
    return {".": _DOT, "-": _DASH, "@": _AT}.get(character, _OTHER)


class Mentions:
    """Candidate PII tokens: those that start with a capital or contain a digit or an at sign.

    Each candidate is a graph node. All other tokens are only used for context features.
    """

    def __init__(self, texts: Texts):
        characters = self._characters = Characters(texts)
        char_classes = characters.mapped(_character_class, np.uint8)
        is_alphanumeric = char_classes <= _DIGIT
        is_between_alnum = np.roll(is_alphanumeric, 1) & np.roll(is_alphanumeric, -1)
        in_token = is_alphanumeric | (
            is_between_alnum & characters.mapped(_TOKEN_CONNECTORS.__contains__)
        )
        boundaries = np.flatnonzero(in_token[1:] != in_token[:-1]) + 1
        starts, ends = boundaries[::2], boundaries[1::2]

        offsets = run_offsets(ends - starts)
        token_char_classes = char_classes[in_token]
        self._digits = run_sums(
            (token_char_classes == _DIGIT).astype(np.int32), offsets
        )
        alnum_counts = run_sums(
            (token_char_classes <= _DIGIT).astype(np.int32), offsets
        )
        # Token hashes ignore case and connectors, so 555-0100 matches 555.0100.
        self._words = run_hashes(characters.lower_case()[is_alphanumeric], alnum_counts)
        self._contents = np.bitwise_or.reduceat(token_char_classes, offsets[:-1])
        self._forms = self._contents.astype(np.int64) << 8 | char_classes[starts]
        self._token_offsets = np.searchsorted(starts, characters.offsets)

        is_node = (char_classes[starts] == _UPPER) | (
            self._contents & (_DIGIT | _AT) > 0
        )
        self._tokens = np.flatnonzero(is_node)
        self._starts = starts[is_node]
        self._ends = ends[is_node]
        self._owners = np.searchsorted(characters.offsets, self._starts, "right") - 1
        self._follows = np.zeros(len(self._tokens), bool)
        self._follows[1:] = (
            (np.diff(self._tokens) == 1)
            & (np.diff(self._owners) == 0)
            & (self._starts[1:] - self._ends[:-1] <= _CONTEXT_WINDOW)
        )

    def is_word(self) -> np.ndarray:
        """Return a mask of the nodes that contain neither a digit nor an at sign."""
        return self._contents[self._tokens] & (_DIGIT | _AT) == 0

    def graph(self) -> TokenGraph:
        """Build the token graph, with skip edges from a token's first mention to each later one.

        This needs one edge per mention and keeps all mentions within two hops of each other.
        """
        chain_targets = np.flatnonzero(self._follows)
        keys = combine(self._words[self._tokens], self._owners)
        _, first_indices, group_ids = np.unique(
            keys, return_index=True, return_inverse=True
        )
        repeats = np.flatnonzero(first_indices[group_ids] != np.arange(len(keys)))
        return TokenGraph(
            self._features(),
            (chain_targets - 1, chain_targets),
            (first_indices[group_ids[repeats]], repeats),
        )

    def labels(
        self, spans: Sequence[Sequence[Span]], label_ids: dict[str, int]
    ) -> np.ndarray:
        """Return the label id of the span that contains each node, or -1 if there is none."""
        labels = np.full(len(self._tokens), -1)
        for text_offset, text_spans in zip(self._characters.offsets, spans):
            for kind, start, end in text_spans:
                first = np.searchsorted(self._starts, text_offset + start)
                labels[
                    first : np.searchsorted(self._ends, text_offset + end, "right")
                ] = label_ids[kind]
        return labels

    def spans(self, labels: np.ndarray, kinds: Sequence[str]) -> list[list[Span]]:
        """Return the spans of each text, merging adjacent nodes with the same nonzero label."""
        spans_by_text = [[] for _ in self._characters.offsets[1:]]
        bounds = np.append(run_starts(labels, np.cumsum(~self._follows)), len(labels))
        is_entity = labels[bounds[:-1]] > 0
        for first, end in zip(bounds[:-1][is_entity], bounds[1:][is_entity]):
            text_offset = self._characters.offsets[self._owners[first]]
            char_range = int(self._starts[first] - text_offset), int(
                self._ends[end - 1] - text_offset
            )
            spans_by_text[self._owners[first]].append(
                (kinds[labels[first]], *char_range)
            )
        return spans_by_text

    def _features(self) -> np.ndarray:
        def token_feature(values: np.ndarray, shift: int = 0) -> np.ndarray:
            return self._within(values, self._tokens + shift, self._token_offsets)

        def char_feature(positions: np.ndarray) -> np.ndarray:
            return self._within(char_shapes, positions, self._characters.offsets)

        char_shapes = self._characters.mapped(
            lambda c: ord("a" if c.isalnum() else c), np.int32
        )
        left_context = combine(
            char_feature(self._starts - 2), char_feature(self._starts - 1)
        )
        right_context = combine(char_feature(self._ends), char_feature(self._ends + 1))
        shape = token_feature(self._forms)
        is_number = token_feature(self._contents) & (_LOWER | _UPPER) == 0
        digit_counts = token_feature(self._digits) * is_number
        # A number may be written as several digit groups, each of which is a separate token.
        is_run_start = ~(self._follows & is_number & np.roll(is_number, 1))
        run_ids = np.cumsum(is_run_start) - 1
        total_digits = np.bincount(run_ids, digit_counts)[run_ids].astype(np.int64)
        templates = [
            (shape,),
            (shape, digit_counts, (self._ends - self._starts) * is_number),
            (shape, digit_counts, total_digits),
            (is_number, total_digits),
            (total_digits, char_feature(self._starts - 1)[is_run_start][run_ids]),
            (shape, left_context),
            (shape, right_context),
            (shape, token_feature(self._forms, -1), left_context),
            (shape, token_feature(self._forms, 1), right_context),
            (token_feature(self._words) * self.is_word(),),
            (shape, token_feature(self._words, -1), left_context),
            (is_number, token_feature(self._words, -1), token_feature(self._words, -2)),
            (
                shape,
                token_feature(self._forms, -1),
                token_feature(self._words, -2),
                left_context,
            ),
        ]
        return np.array(
            [combine(*template, index) for index, template in enumerate(templates)]
        )

    def _within(
        self, values: np.ndarray, indices: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Look up one value per node, returning 0 where the index is outside the node's text."""
        in_bounds = (offsets[self._owners] <= indices) & (
            indices < offsets[self._owners + 1]
        )
        return values.take(indices, mode="clip") * in_bounds
