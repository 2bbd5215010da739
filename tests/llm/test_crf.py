"""Test CRF forward-backward and Viterbi against brute-force enumeration of tag sequences."""

import random
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tillhouse.llm.crf import Crf
from tillhouse.llm.secrets import detect_file_kinds, build_token_chain
from tillhouse.llm.toxicity import build_word_chain


def make_random_crf(chain) -> Crf:
    rng = np.random.default_rng(0)
    features = pd.Index(np.unique(chain.features))
    return Crf(
        features, rng.normal(0, 0.4, (2, len(features) + 1)), rng.normal(0, 1, (3, 3))
    )


@pytest.mark.parametrize("block_tokens", [1, 3, 100])
@pytest.mark.parametrize("words", range(8))
def test_inference_matches_brute_force(monkeypatch, words, block_tokens):
    monkeypatch.setattr("tillhouse.llm.crf.BLOCK_TOKENS", block_tokens)
    chain = build_token_chain(pa.array([" ".join("abcdefg"[:words])]))
    crf = make_random_crf(chain)
    scores = crf.scores(chain)
    positions = np.arange(words + 1)
    step_scores = crf.transitions[:, :, None] + scores
    paths = np.array([(*tags, 0) for tags in product(range(3), repeat=words)])
    weights = np.exp(
        [step_scores[np.append(0, tags[:-1]), tags, positions].sum() for tags in paths]
    )
    expected = [weights @ (paths == tag) / weights.sum() for tag in range(3)]
    assert crf.marginals(scores) == pytest.approx(np.array(expected))
    assert crf.best_tags(scores).tolist() == paths[weights.argmax()].tolist()


def test_marginals_are_independent_of_batching():
    texts = ["a=b c", "", "x", "one two\nthree: 4 five six", " y"]
    crf = make_random_crf(build_token_chain(pa.array(texts)))
    unbatched = [
        crf.marginals(crf.scores(build_token_chain(pa.array([text])))) for text in texts
    ]
    batched = crf.marginals(crf.scores(build_token_chain(pa.array(texts))))
    assert batched == pytest.approx(np.hstack(unbatched))


@pytest.mark.parametrize("window", [1, 17, 200, 10_000])
@pytest.mark.parametrize("with_marks", [True, False])
def test_windowed_scoring_matches_full_text_scoring(window, with_marks):
    rng = random.Random(window)
    parts = [*"aB3İ😀_-=/:,\n", " ", " ", "  ", "word", "--- ..."]
    lengths = 0, 900, 3, 60, 0, 400
    texts = pa.array(
        ["".join(rng.choices(parts, k=n)) for n in lengths] + ["x" * 300, " " * 300]
    )
    file_kinds = detect_file_kinds(texts)

    def build_chain(windows, text_indices):
        return (
            build_token_chain(windows, file_kinds[text_indices])
            if with_marks
            else build_word_chain(windows)[0]
        )

    full_chain = build_chain(texts, np.arange(len(texts)))
    crf = make_random_crf(full_chain)
    _, *actual = crf.read(texts, build_chain, window)
    assert all(
        map(
            np.array_equal,
            actual,
            (full_chain.starts, full_chain.ends, crf.scores(full_chain)),
        )
    )
