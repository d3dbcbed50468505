"""Exact semi-Markov CRF decoding of a whole text, with upper-bound pruning to keep the per-token cost low.

Every segment up to the maximum length gets an upper bound on its score: the sum of its token weights, vectorised over
all segments, plus the most that segment-level features can add for its outline. A segment whose bound is below the
score of labelling its tokens as outside cannot be part of the best labelling and is pruned. The rest are fully scored
and decoded. The bounds are derived from the model weights alone, so the result is the same as decoding all segments.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np

from airtrust.llm.personal_patterns import Span
from airtrust.llm.segment_features import (
    CUE_WINDOW,
    FEATURE_WORDS,
    ROLES,
    SEPARATOR,
    Passage,
    describe,
)
from airtrust.llm.semi_crf import SemiCrf

_MAX_CACHED_TOKENS = 500_000
_UNKNOWN, _START = 0, 1
_ROUNDING_TOLERANCE = 1e-3


class _TokenClasses(dict):
    """Cache mapping each token to a class id, shared by all tokens that the model cannot distinguish.

    Also stores the weights of each class by role and entity type.
    """

    def __init__(self, model: SemiCrf, outline_ids: dict[str, int]):
        self._model = model
        self._outline_numbers = outline_ids
        self._numbers = {}
        cues = [
            feature.removeprefix("cue:")
            for feature in model.weights
            if feature.startswith("cue:")
        ]
        self._known_words = FEATURE_WORDS.union(cues)
        self.weights = np.empty((len(ROLES), 0, len(model.max_tokens)), np.float32)
        self.outline = np.empty(0, np.intp)
        self.is_word = np.empty(0, bool)
        self._plain_word = self._number("x" * (max(map(len, self._known_words)) + 1))

    def __missing__(self, token: str) -> int:
        if len(self) >= _MAX_CACHED_TOKENS:
            self.clear()
        is_plain = (
            token.isalpha() and token.islower() and token not in self._known_words
        )
        class_id = self[token] = self._plain_word if is_plain else self._number(token)
        return class_id

    def _number(self, token: str) -> int:
        token_info = describe(token)
        weights = self._model.weights
        known_features = tuple(
            tuple(filter(weights.__contains__, token_info.roles[role]))
            for role in ROLES
        )
        outline_id = self._outline_numbers.get(token_info.outline, _UNKNOWN)
        is_word = bool(token_info.roles["cue"])
        if (known_features, outline_id, is_word) not in self._numbers:
            self._numbers[known_features, outline_id, is_word] = len(self._numbers)
            role_weights = [
                [sum(map(weights.get, names), np.zeros(self.weights.shape[2]))]
                for names in known_features
            ]
            self.weights = np.append(self.weights, np.float32(role_weights), axis=1)
            self.outline, self.is_word = np.append(self.outline, outline_id), np.append(
                self.is_word, is_word
            )
        return self._numbers[known_features, outline_id, is_word]


class SegmentSearch:
    def __init__(self, model: SemiCrf, tokens_per_batch: int = 2**15):
        self._model = model
        self._step = tokens_per_batch
        self._longest = max(model.max_tokens.values())
        outline_ids, self._following, self._most_added = _build_shape_trie(model)
        self._classes = _TokenClasses(model, outline_ids)

        # An entity's transition score gain over labelling its tokens as outside, and the most an adjacent entity adds.
        trans = model.transitions
        lengths = np.arange(1, self._longest + 1)[:, None]
        base_gain = (
            trans[0, 1:]
            + trans[1:, 0]
            - (lengths + 1) * trans[0, 0]
            + _ROUNDING_TOLERANCE
        )
        adjacency_gain = trans - trans[:, :1] - trans[:1] + trans[0, 0]
        self._from_left = adjacency_gain.max(axis=0)[1:]
        self._from_right = adjacency_gain.max(axis=1)[1:]
        length_mask = lengths <= np.fromiter(model.max_tokens.values(), int)
        self._gains = np.where(
            length_mask, base_gain + self._from_left + self._from_right, -np.inf
        ).astype(np.float32)

    def entities(self, text: str) -> list[Span]:
        passage, spans = Passage(text), []
        for group in _group_overlapping_segments(self._contenders(passage.tokens)):
            offset, group_end = group[0][0], min(
                max(end for _, end in group) + 1, len(passage.tokens)
            )
            by_end = sorted(group, key=lambda segment: segment[1])
            candidates = (
                (start - offset, end - offset, passage.features(start, end))
                for start, end in by_end
            )
            decoded = self._model.decode(group_end - offset, candidates)
            spans += [
                (entity_type, *passage.span(offset + start, offset + end))
                for entity_type, start, end in decoded
            ]
        return spans

    def _contenders(self, tokens: list[str]) -> list[tuple[int, int]]:
        """Return the candidate segments that may outscore the outside label, in sorted order."""
        padded = [""] * CUE_WINDOW + tokens + [""] * self._longest
        class_ids = np.fromiter(
            map(self._classes.__getitem__, padded), np.intp, len(padded)
        )
        candidates = []
        for offset in range(0, len(tokens), self._step):
            bounds = self._ceilings(
                class_ids[offset : offset + CUE_WINDOW + self._step + self._longest]
            )
            if (flat_indices := np.flatnonzero(bounds > 0)).size:
                length_idx, start, type_id = np.unravel_index(
                    flat_indices, bounds.shape
                )
                candidates.append(
                    (
                        offset + start,
                        offset + start + length_idx + 1,
                        type_id,
                        bounds.take(flat_indices),
                    )
                )
        if not candidates:
            return []

        # Tighten the bounds: the adjacency gain they assume applies only if another candidate is adjacent.
        start, end, type_id, bound = map(np.concatenate, zip(*candidates))
        bound -= self._from_left[type_id] * ~np.isin(start, end) + self._from_right[
            type_id
        ] * ~np.isin(end, start)
        keep_mask = (bound > 0) & (end <= len(tokens))
        return sorted(set(zip(start[keep_mask].tolist(), end[keep_mask].tolist())))

    def _ceilings(self, class_ids: np.ndarray) -> np.ndarray:
        """Return score upper bounds indexed by (length - 1, start token, entity type).

        Only start tokens whose full context lies within ``class_ids`` are included.
        """
        n_starts = len(class_ids) - CUE_WINDOW - self._longest
        token_classes = self._classes
        first, last, inside, previous, following, cue = token_classes.weights.take(
            class_ids, axis=1
        )
        positions = np.arange(len(class_ids))
        last_word = np.maximum.accumulate(
            np.where(token_classes.is_word[class_ids], positions, -1)
        )[CUE_WINDOW - 1 :][:n_starts]
        prefix_scores = (
            first[CUE_WINDOW:][:n_starts] + previous[CUE_WINDOW - 1 :][:n_starts]
        )
        prefix_scores += (
            cue.take(last_word, axis=0) * (last_word >= positions[:n_starts])[:, None]
        )
        end_scores = last[:-1] + following[1:]
        outline_ids = token_classes.outline[class_ids]

        bounds = np.empty((self._longest, *prefix_scores.shape), np.float32)
        nodes = _START
        for bound, end in zip(bounds, range(CUE_WINDOW, len(class_ids))):
            nodes = self._following[nodes, outline_ids[end : end + n_starts]]
            prefix_scores += inside[end : end + n_starts]
            np.add(
                prefix_scores + end_scores[end : end + n_starts],
                self._most_added.take(nodes, axis=0),
                out=bound,
            )
        return bounds + self._gains[:, None]


def _build_shape_trie(model: SemiCrf) -> tuple[dict[str, int], np.ndarray, np.ndarray]:
    """Build a trie of the segment outlines that have weights, with edges labelled by token outline id.

    Returns the token outline ids, the child node for each (node, outline id) pair, and the maximum score that each
    node's segment-level features can add.
    """
    max_weights = defaultdict(float)
    outline_ids = {}
    edges = {}
    for feature, weights in model.weights.items():
        if SEPARATOR in feature:
            outline, template, _ = feature.split(SEPARATOR)
            node = _START
            for part in outline.split(" "):
                node = edges.setdefault(
                    (node, outline_ids.setdefault(part, len(outline_ids) + 1)),
                    len(edges) + 2,
                )
            max_weights[node, template] = np.maximum(
                max_weights[node, template], weights
            )

    children = np.full((len(edges) + 2, len(outline_ids) + 1), _UNKNOWN, np.int32)
    max_scores = np.zeros((len(children), len(model.max_tokens)), np.float32)
    for edge, node in edges.items():
        children[edge] = node
    for (node, _), weights in max_weights.items():
        max_scores[node] += weights
    return outline_ids, children, max_scores


def _group_overlapping_segments(
    segments: list[tuple[int, int]],
) -> Iterator[list[tuple[int, int]]]:
    """Yield groups of overlapping or adjacent segments.

    A token that no segment covers is always labelled outside, so the groups can be decoded independently.
    """
    group, max_end = [], 0
    for start, end in segments:
        if group and start > max_end:
            yield group
            group = []
        group.append((start, end))
        max_end = max(max_end, end)
    if group:
        yield group
