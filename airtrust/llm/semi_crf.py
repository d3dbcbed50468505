"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

A labelling splits a token sequence into segments. A segment is either a single token outside any entity, or an entity
of bounded length that is scored as a whole. Dynamic programming chooses boundaries and entity types jointly.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np

# A candidate entity: (start token, exclusive end token, features). Candidates must be sorted by end.
Candidate = tuple[int, int, Sequence[str]]
# (entity type, start token, exclusive end token)
Entity = tuple[str, int, int]

_IMPOSSIBLE_SCORE = -1e9


@dataclass(frozen=True)
class SemiCrf:
    """A semi-Markov CRF model.

    ``weights`` holds a score per feature and entity type. ``transitions`` holds the label-to-label scores, where
    label 0 means outside any entity.
    """

    max_tokens: Mapping[str, int]
    weights: Mapping[str, np.ndarray]
    transitions: np.ndarray

    def scores(self, features: Sequence[str], n_tokens: int) -> np.ndarray:
        """Return a segment's score for each entity type."""
        total = sum(
            self.weights[feature] for feature in features if feature in self.weights
        )
        return np.where(
            np.fromiter(self.max_tokens.values(), int) >= n_tokens,
            total,
            _IMPOSSIBLE_SCORE,
        )

    def decode(self, n_tokens: int, candidates: Iterable[Candidate]) -> list[Entity]:
        """Return the entities of the highest-scoring labelling, using Viterbi decoding.

        Ties are broken in favour of the outside label, then the entity type listed first.
        """
        entity_types = list(self.max_tokens)
        best_scores = np.full((n_tokens + 1, len(entity_types) + 1), _IMPOSSIBLE_SCORE)
        best_scores[0, 0] = 0
        backpointers = np.zeros(best_scores.shape, int)
        entry_scores = np.empty_like(best_scores)
        candidates = iter(candidates)
        next_candidate = next(candidates, None)
        for end in range(1, n_tokens + 1):
            entry_scores[end - 1] = (
                best_scores[end - 1, :, None] + self.transitions
            ).max(axis=0)
            best_scores[end, 0], backpointers[end, 0] = (
                entry_scores[end - 1, 0],
                end - 1,
            )
            while next_candidate and next_candidate[1] == end:
                (start, _, features), next_candidate = next_candidate, next(
                    candidates, None
                )
                totals = entry_scores[start, 1:] + self.scores(features, end - start)
                backpointers[end, 1:][totals > best_scores[end, 1:]] = start
                np.maximum(best_scores[end, 1:], totals, out=best_scores[end, 1:])

        entities = []
        end = n_tokens
        label = best_scores[n_tokens].argmax()
        while end:
            start = int(backpointers[end, label])
            if label:
                entities.append((entity_types[label - 1], start, end))
            end = start
            label = (best_scores[start] + self.transitions[:, label]).argmax()
        return entities[::-1]


def fit_semi_crf(
    examples: Sequence[tuple[int, Sequence[Candidate], Sequence[Entity]]],
    max_tokens: Mapping[str, int],
    steps: int = 40,
    l2_penalty: float = 0.1,
) -> SemiCrf:
    """Fit a model by maximising the conditional likelihood of ``(token count, candidates, entities)`` examples.

    Entities must be among the candidates and must not overlap. Forward-backward runs on all sequences in one batch.
    """
    entity_types = list(max_tokens)
    max_length = max(max_tokens.values())
    lengths = np.array([n_tokens for n_tokens, _, _ in examples], int)
    vocabulary: dict[str, int] = {}
    coords, candidate_ids, feature_ids, targets = [], [], [], []
    true_transitions = np.zeros((len(entity_types) + 1, len(entity_types) + 1))
    for sequence_id, (n_tokens, candidates, entities) in enumerate(examples):
        labels = {
            (start, end): entity_types.index(entity_type) + 1
            for entity_type, start, end in entities
        }
        for start, end, features in candidates:
            candidate_ids += [len(coords)] * len(features)
            feature_ids += [
                vocabulary.setdefault(feature, len(vocabulary)) for feature in features
            ]
            coords.append((start, end - start - 1, sequence_id))
            targets.append(labels.get((start, end), 0))
        path: list[int | None] = [0] * (n_tokens + 1)
        for (start, end), label in labels.items():
            path[start + 1 : end + 1] = [label] + [None] * (end - start - 1)
        path = [label for label in path if label is not None]
        np.add.at(true_transitions, (path[:-1], path[1:]), 1)

    weights = np.zeros((len(vocabulary), len(entity_types)))
    transitions = np.zeros_like(true_transitions)
    if not coords:
        return SemiCrf(dict(max_tokens), {}, transitions)
    coords, candidate_ids, feature_ids = (
        tuple(np.array(coords).T),
        np.array(candidate_ids),
        np.array(feature_ids),
    )
    targets = np.array(targets)[:, None] == np.arange(1, len(entity_types) + 1)
    length_mask = coords[1][:, None] < np.fromiter(max_tokens.values(), int)
    squared_grads = [np.full_like(weights, 1e-3), np.full_like(transitions, 1e-3)]
    for learning_rate in np.linspace(1.0, 0.1, steps):
        scores = np.stack(
            [np.bincount(candidate_ids, column[feature_ids]) for column in weights.T],
            axis=1,
        )
        potentials = np.zeros(
            (lengths.max(), max_length, len(examples), len(entity_types) + 1)
        )
        potentials[:, 0, :, 0] = np.arange(lengths.max())[:, None] < lengths
        potentials[(*coords, slice(1, None))] = np.exp(scores) * length_mask
        marginals, expected_transitions = _compute_marginals(
            potentials, np.exp(transitions), lengths
        )
        errors = targets - marginals[coords][:, 1:]
        weight_grads = np.stack(
            [np.bincount(feature_ids, column[candidate_ids]) for column in errors.T],
            axis=1,
        )
        grads = (
            weight_grads - l2_penalty * weights,
            true_transitions - expected_transitions - l2_penalty * transitions,
        )
        for params, grad, squared_grad in zip(
            (weights, transitions), grads, squared_grads
        ):
            squared_grad *= 0.7
            squared_grad += grad**2
            params += learning_rate * grad / np.sqrt(squared_grad + 0.1)
    return SemiCrf(dict(max_tokens), dict(zip(vocabulary, weights)), transitions)


def _compute_marginals(
    potentials: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward and return the segment marginals and the expected transition counts.

    The marginals are indexed by (start token, length - 1, sequence, label).
    """
    n_tokens, max_length, n_sequences, n_labels = potentials.shape
    forward, backward = np.zeros((2, n_tokens + max_length + 1, n_sequences, n_labels))
    forward[0, :, 0] = 1
    for start in range(n_tokens):
        forward[start + 1 : start + max_length + 1] += (
            forward[start] @ transitions * potentials[start]
        )
    ends = lengths, np.arange(n_sequences)
    backward[ends] = 1 / forward[ends].sum(axis=1, keepdims=True)

    marginals = np.empty_like(potentials)
    transition_sums = np.zeros_like(transitions)
    for start in reversed(range(n_tokens)):
        suffix_weights = (
            potentials[start] * backward[start + 1 : start + max_length + 1]
        )
        marginals[start] = forward[start] @ transitions * suffix_weights
        backward[start] += suffix_weights.sum(axis=0) @ transitions.T
        transition_sums += forward[start].T @ suffix_weights.sum(axis=0)
    return marginals, transition_sums * transitions
