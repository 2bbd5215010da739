"""Test N-best segmentation against brute-force enumeration and the SentencePiece library."""

import random
import struct
from itertools import islice

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.documents import documents, make_edge_case_rows, prose, read_sample_rows
from tests.support import sort_rows, collect_tuples
from tillhouse.llm.corpus import get_tokenizer_path
from tillhouse.llm.pieces import (
    VOCABULARY,
    PieceModel,
    explode_segmentations,
    decode_pieces,
    encode_pieces,
    piece_segmentations,
)


@pytest.fixture(scope="module")
def model():
    return PieceModel(get_tokenizer_path(VOCABULARY))


def enumerate_segmentation_costs(lattice, text: str) -> list[int]:
    if not text:
        return [0]
    return [
        piece[1] + suffix_cost
        for end in range(1, len(text) + 1)
        if (piece := lattice.endings.get(text[:end]))
        for suffix_cost in enumerate_segmentation_costs(lattice, text[end:])
    ]


def write_unigram_model(path, scores: dict[str, float]):
    """Write a minimal unigram model with synthetic scores in SentencePiece's protobuf format."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def serialize_piece(text: str, score: float, kind: int = 1) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, kind),
        )

    pieces = [
        serialize_piece("<unk>", 0, kind=2),
        *map(serialize_piece, scores, scores.values()),
    ]
    path.write_bytes(b"".join(pieces) + encode_field(3, encode_field(1, b"identity")))
    return path


@pytest.mark.parametrize("text", [" interesting", "aaaaaaaaaa", " the  other", "x"])
def test_search_yields_all_paths_in_cost_order(model, text):
    paths = list(model.lattice.paths(text))
    assert [cost for cost, _ in paths] == sorted(
        enumerate_segmentation_costs(model.lattice, text)
    )
    assert len({tuple(ids) for _, ids in paths}) == len(paths)


def test_unigram_n_best_matches_sentencepiece(spark, tmp_path):
    rng = random.Random(0)
    pieces = [*"▁abc", "ab", "bc", "▁a", "▁ab", "abc", "ca", "c▁b"]
    model = PieceModel(
        write_unigram_model(tmp_path / "m", {p: rng.uniform(-9, -1) for p in pieces})
    )
    texts = ["abc", "abc bca", " cab  abc ", "b"]
    encoded_df = encode_pieces(
        documents(spark, list(enumerate(texts))), model, n_best=3
    )
    assert collect_tuples(
        explode_segmentations(encoded_df), "doc_id", "rank", "ids"
    ) == [
        (doc_id, rank, ids)
        for doc_id, text in enumerate(texts)
        for rank, ids in enumerate(model.processor.nbest_encode(text, nbest_size=3))
    ]


@pytest.mark.parametrize("n_best", [1, 2, 9])
def test_per_word_search_matches_whole_text_search(model, n_best):
    texts = [prose(seed, seed) for seed in range(1, 40)] + [
        "a" * 300 + " ①é\n",
        "the the the",
    ]
    _, scores, alternatives = model.encode(texts, n_best)
    for text, best_score, text_alternatives in zip(texts, scores, alternatives):
        expected_paths = islice(model.lattice.paths(" " + text), n_best)
        assert [best_score, *(score for score, _ in text_alternatives)] == [
            -cost / 1e6 for cost, _ in expected_paths
        ]


def test_sentencepiece_decodes_job_output(spark, sample_dir, model):
    actual = collect_tuples(
        piece_segmentations(spark, sample_dir), "doc_id", "ids", "round_trip"
    )
    texts = {row["doc_id"]: row["text"] for row in read_sample_rows(sample_dir)}
    assert {doc_id: model.processor.decode(ids) for doc_id, ids, _ in actual} == texts
    assert all(round_trip for *_, round_trip in actual)
    reference_token_count = sum(map(len, model.processor.encode(list(texts.values()))))
    assert sum(len(ids) for _, ids, _ in actual) <= 1.02 * reference_token_count


def test_all_segmentations_of_edge_case_rows_round_trip(odd_docs, model):
    segmentations_df = explode_segmentations(encode_pieces(odd_docs, model))
    actual = collect_tuples(
        segmentations_df.select("doc_id", decode_pieces("ids", model), "rank", "ids")
    )
    expected = sort_rows(
        (doc_id, text or "") for doc_id, text, *_ in make_edge_case_rows()
    )
    assert [(doc_id, text) for doc_id, text, rank, _ in actual if rank == 0] == expected
    assert {(doc_id, text) for doc_id, text, *_ in actual} == set(expected)
    assert len({tuple(ids) for doc_id, *_, ids in actual if doc_id == 4}) == 4


def test_encodes_batch_of_empty_texts(model):
    ids, scores, alternatives = model.encode(["", ""], 4)
    assert (ids.to_pylist(), scores, alternatives) == ([[], []], [0, 0], [[], []])
    assert not np.signbit(scores).any()


def test_decodes_edge_case_ids(model):
    id_lists = pa.array([None, [], [1, 272, 2], [272, None], [272, 10**6], [258]])
    assert model.decode(id_lists) == ["", "", "the", "the ⁇ ", "the ⁇ ", "�"]


def test_empty_input(no_docs, model):
    assert encode_pieces(no_docs, model).isEmpty()
