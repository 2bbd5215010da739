"""Linear-chain conditional random fields (Lafferty et al., ICML 2001).

The texts in a batch are concatenated into one chain. Each ends in a sentinel token constrained to
tag 0, which makes them independent. The recurrences are semiring products computed with a parallel
prefix scan, so a block of tokens takes a logarithmic number of array operations.

Features for a long text are extracted in windows whose overlap exceeds any feature's context, and
each block starts from the previous block's final state. The tags are therefore identical to those
from processing the whole text at once, while only a few numbers are stored per token.
"""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.texts import (
    CodePointBatch,
    TextLayout,
    hash_arrays,
    sizes_to_offsets,
)

OUTSIDE = 0
MAX_EXAMPLES = 12_000
WINDOW_CHARACTERS = 1 << 18
BLOCK_TOKENS = 1 << 15
_MIN_WEIGHT = 0.001
_FORBIDDEN_SCORE = -1e4
_TRAINING_ITERATIONS = 60

# Punctuation used in keys and paths; a window never splits words joined by these characters.
CONNECTOR_CHARS = "+/_.=-"
_WORD_REST = rf"[\w{CONNECTOR_CHARS}]*+"
_CONTEXT = rf"(?:[\W_]++[^\W_]{_WORD_REST}){{5}}"
_WINDOW_BOUNDARY = re.compile(f"{_WORD_REST}({_CONTEXT}){_CONTEXT}")

Example = tuple[str, Sequence[tuple[int, int]]]


class Chain(NamedTuple):
    """Token offsets for a batch of texts, with one row of `features` per feature template."""

    characters: CodePointBatch
    starts: np.ndarray
    ends: np.ndarray
    features: Sequence[np.ndarray] = ()

    def firsts(self) -> np.ndarray:
        """Return the index of each text's first token, followed by the total token count."""
        return np.searchsorted(self.starts, self.characters.bounds)

    def neighbour(self, values: np.ndarray, offset: int) -> np.ndarray:
        """Return the value `offset` positions from each token, or 0 if outside the token's text."""
        shifted = np.roll(values, -offset)
        out_of_bounds = self.firsts()[:, None] + np.arange(
            min(0, -offset), max(0, -offset)
        )
        shifted[out_of_bounds % len(values)] = 0
        return shifted

    def described(self, *templates: Sequence[np.ndarray]) -> "Chain":
        """Return a copy with one feature per template, hashed from the template's token values."""
        hashes = [
            hash_arrays(index + 1, *arrays) for index, arrays in enumerate(templates)
        ]
        return self._replace(features=hashes)

    def covered(
        self, spans_by_text: Iterable[Sequence[tuple[int, int]]]
    ) -> Iterable[slice]:
        """Yield the slice of tokens overlapping each (start, end) span of each text."""
        offsets = self.characters.bounds
        for text_start, text_end, spans in zip(offsets, offsets[1:] - 1, spans_by_text):
            for start, end in spans or ():
                first_token = np.searchsorted(self.ends, text_start + start, "right")
                yield slice(
                    first_token,
                    np.searchsorted(self.starts, min(text_start + end, text_end)),
                )


class ScoredTokens(NamedTuple):
    """Token offsets for a batch of texts, with emission `scores` for each tag."""

    layout: TextLayout
    starts: np.ndarray
    ends: np.ndarray
    scores: np.ndarray


class Crf(NamedTuple):
    """A CRF model: feature `weights` for every tag except the first, and tag transition scores.

    Unknown features map to a trailing zero weight.
    """

    features: pd.Index
    weights: np.ndarray
    transitions: np.ndarray

    def read(
        self,
        texts: pa.Array,
        extract_features: Callable[[pa.Array, np.ndarray], Chain],
        window_size: int = WINDOW_CHARACTERS,
    ) -> ScoredTokens:
        """Score all tokens in the texts, keeping about one window of features in memory at a time.

        `extract_features` receives a batch of windows and the index of each window's source text.
        """
        strings, results = texts.to_pylist(), []
        layout = TextLayout(strings)
        windows = np.array(
            [
                (i, *bounds)
                for i, s in enumerate(strings)
                for bounds in _iter_windows(s, window_size)
            ]
        )
        batch_ids = sizes_to_offsets(windows[:, -1] - windows[:, 1])[:-1] // window_size
        for batch in np.split(windows, np.flatnonzero(np.diff(batch_ids)) + 1):
            text_ids, window_starts, core_starts, core_ends, window_ends = batch.T
            window_texts = [
                strings[i][start:end]
                for i, start, end in zip(text_ids, window_starts, window_ends)
            ]
            chain = extract_features(
                pa.array(window_texts, pa.large_string()), text_ids
            )
            window_ids = np.repeat(np.arange(len(batch)), np.diff(chain.firsts()))
            starts_in_text = (
                chain.starts
                + (window_starts - chain.characters.bounds[:-1])[window_ids]
            )
            in_core = (starts_in_text >= core_starts[window_ids]) & (
                starts_in_text < core_ends[window_ids]
            )
            starts = starts_in_text + layout.bounds[text_ids][window_ids]
            columns = starts, starts + chain.ends - chain.starts, self.scores(chain)
            results.append([column.compress(in_core, axis=-1) for column in columns])
        return ScoredTokens(
            layout, *(np.concatenate(column, axis=-1) for column in zip(*results))
        )

    def scores(self, chain: Chain) -> np.ndarray:
        """Return the emission score of each tag at each token."""
        return _sum_feature_weights(
            self.weights, map(self.features.get_indexer, chain.features), chain
        )

    def pair_marginals(self, scores: np.ndarray) -> np.ndarray:
        """Return the marginal probability of each (previous tag, tag) pair at each token."""
        return np.concatenate(list(self._forward_backward(scores)), axis=-1)

    def marginals(self, scores: np.ndarray) -> np.ndarray:
        """Return the marginal probability of each tag at each token."""
        return np.hstack(
            [pairs.sum(axis=0) for pairs in self._forward_backward(scores)]
        )

    def best_tags(self, scores: np.ndarray) -> np.ndarray:
        """Return the most probable tag sequence using Viterbi decoding."""
        initial_state = (1 - np.eye(len(scores))[OUTSIDE]) * _FORBIDDEN_SCORE
        blocks = _scan_blocks(
            initial_state, map(self._steps, _split_blocks(scores)), _max_sum
        )
        backpointers = np.hstack(
            [
                np.int8((best[:, None] + potentials).argmax(0))
                for best, potentials in blocks
            ]
        )
        return _scan_states(
            np.int8([OUTSIDE]), backpointers[:, None, ::-1], _compose_backpointers
        )[0, ::-1]

    def _steps(self, scores: np.ndarray) -> np.ndarray:
        """Return log potentials (transition + emission), indexed by previous tag, tag and token."""
        return self.transitions[:, :, None] + scores

    def _forward_backward(self, scores: np.ndarray) -> Iterator[np.ndarray]:
        backward_potentials = (
            np.exp(self._steps(block)).transpose(1, 0, 2)
            for block in _split_blocks(scores[:, ::-1])
        )
        backward_states = [
            states
            for states, _ in _scan_blocks(
                np.ones(len(scores)), backward_potentials, _sum_product
            )
        ]
        forward_potentials = (
            np.exp(self._steps(block)) for block in _split_blocks(scores)
        )
        forward_scan = _scan_blocks(
            np.eye(len(scores))[OUTSIDE], forward_potentials, _sum_product
        )
        for (forward, potentials), backward in zip(
            forward_scan, _split_blocks(np.hstack(backward_states)[:, ::-1])
        ):
            joint = forward[:, None] * potentials * backward
            yield joint / joint.sum(axis=(0, 1))


def fit_crf(
    chain: Chain, tags: np.ndarray, transition_mask: np.ndarray, l2_penalty: float
) -> Crf:
    """Maximize the L2-regularized log-likelihood of `tags` using resilient propagation (Rprop).

    `transition_mask` marks the allowed (previous tag, tag) transitions.
    """
    feature_ids, features = pd.factorize(np.concatenate(chain.features))
    feature_ids, num_tags, num_features = (
        feature_ids.reshape(-1, len(tags)),
        len(transition_mask),
        len(features),
    )
    observed = np.zeros((num_tags, num_tags, len(tags)))
    observed[np.append(OUTSIDE, tags[:-1]), tags, np.arange(len(tags))] = 1

    def build_model(params: np.ndarray) -> Crf:
        transitions = np.where(
            transition_mask,
            params[: transition_mask.size].reshape(transition_mask.shape),
            _FORBIDDEN_SCORE,
        )
        return Crf(
            pd.Index(features),
            params[transition_mask.size :].reshape(-1, num_features),
            transitions,
        )

    params, prev_sign = np.zeros(
        (2, transition_mask.size + (num_tags - 1) * num_features)
    )
    step_sizes = np.full(len(params), 0.1)
    for _ in range(_TRAINING_ITERATIONS):
        model = build_model(params)
        errors = observed - model.pair_marginals(
            _sum_feature_weights(model.weights, feature_ids, chain)
        )
        feature_gradients = [
            np.bincount(
                feature_ids.ravel(), np.tile(error, len(feature_ids)), num_features
            )
            for error in errors.sum(axis=0)[1:]
        ]
        gradient = np.concatenate([errors.sum(axis=2).ravel(), *feature_gradients])
        gradient_sign = np.sign(gradient - l2_penalty * params)
        sign_changed = gradient_sign * prev_sign < 0
        step_sizes = np.minimum(
            step_sizes * np.select([sign_changed, prev_sign != 0], [0.5, 1.2], 1), 0.5
        )
        prev_sign = np.where(sign_changed, 0, gradient_sign)
        params += prev_sign * step_sizes

    _, weights, transitions = build_model(params)
    feature_mask = np.abs(weights).max(axis=0) >= _MIN_WEIGHT
    pruned_weights = np.pad(weights[:, feature_mask], [(0, 0), (0, 1)])
    return Crf(
        pd.Index(features[feature_mask]),
        np.ascontiguousarray(pruned_weights),
        transitions,
    )


def sample_examples(
    passages: DataFrame, max_examples: int = MAX_EXAMPLES
) -> list[Example]:
    """Deterministically sample up to `max_examples` short labelled passages (`text`, `spans`)."""
    non_null_df = passages.where(F.col("text").isNotNull()).select("text", "spans")
    return non_null_df.orderBy(F.xxhash64("text", "spans")).take(max_examples)


def _iter_windows(text: str, window_size: int) -> Iterator[tuple[int, int, int, int]]:
    """Yield (window start, core start, core end, window end) offsets for overlapping windows.

    The cores partition the text and its sentinel position, with five words of context on each side
    of a boundary.
    """
    window_start = core_start = 0
    while boundary := _WINDOW_BOUNDARY.match(text, core_start + window_size):
        yield window_start, core_start, boundary.end(1), boundary.end()
        window_start, core_start = boundary.span(1)
    yield window_start, core_start, len(text) + 1, len(text)


def _sum_feature_weights(
    weights: np.ndarray, feature_ids: Iterable[np.ndarray], chain: Chain
) -> np.ndarray:
    scores = np.zeros((len(weights) + 1, len(chain.starts)))
    for template_feature_ids in feature_ids:
        scores[1:] += weights.take(template_feature_ids, axis=1)
    scores[1:, chain.firsts()[1:] - 1] = _FORBIDDEN_SCORE
    return scores


def _split_blocks(values: np.ndarray) -> list[np.ndarray]:
    return np.split(
        values, range(BLOCK_TOKENS, values.shape[-1], BLOCK_TOKENS), axis=-1
    )


def _scan_blocks(
    initial_state: np.ndarray, blocks: Iterable[np.ndarray], product_fn: Callable
) -> Iterator[tuple]:
    """Yield each block's exclusive prefix states and steps, carrying state across blocks."""
    for steps in blocks:
        states = _scan_states(initial_state, steps, product_fn)
        initial_state = product_fn(states[None, :, -1:], steps[..., -1:])[0, :, 0]
        yield states, steps


def _scan_states(
    initial_state: np.ndarray, steps: np.ndarray, product_fn: Callable
) -> np.ndarray:
    """Compute an exclusive prefix scan: each state is `initial_state` times all earlier steps."""
    num_steps = steps.shape[-1]
    states = np.empty((len(initial_state), num_steps), initial_state.dtype)
    if num_steps == 1:
        states[:, 0] = initial_state
        return states
    even = steps[..., 0 : num_steps - 1 : 2]
    odd = steps[..., 1::2]
    paired = np.concatenate(
        [product_fn(even, odd), steps[..., num_steps - num_steps % 2 :]], axis=-1
    )
    states[:, ::2] = _scan_states(initial_state, paired, product_fn)
    states[:, 1::2] = product_fn(states[None, :, 0 : num_steps - 1 : 2], even)[0]
    return states


def _sum_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    product = sum(left[:, tag, None] * right[tag] for tag in range(len(right)))
    return product / product.sum(axis=(0, 1))


def _max_sum(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    best = left[:, 0, None] + right[0]
    for tag in range(1, len(right)):
        np.maximum(best, left[:, tag, None] + right[tag], out=best)
    return best


def _compose_backpointers(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return sum((left == tag) * right[tag] for tag in range(len(right)))
