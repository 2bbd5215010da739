"""Check that token shards round-trip the IDs the reference tokenizer produces for full texts."""

import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.documents import make_edge_case_rows, read_sample_rows
from tests.support import sort_rows, collect_tuples
from tillhouse.llm.byte_bpe import BatchEncoder
from tillhouse.llm.corpus import get_tokenizer_path
from tillhouse.llm.token_shards import (
    VOCABULARY,
    token_shard_digests,
    write_token_shards,
)
from tillhouse.llm.wavelet import WaveletMatrix, build_planes


def reference_token_ids(texts, name=VOCABULARY) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(name)))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize(
    ("length", "bits"), [(0, 3), (1, 1), (512, 8), (5000, 16), (1500, 17)]
)
def test_wavelet_matrix_queries_match_plain_array(length, bits):
    ids = (np.random.default_rng(0).zipf(1.3, length) * 40503 % (1 << bits)).astype(
        np.uint32
    )
    matrix = WaveletMatrix(build_planes(ids, bits), length)
    assert (
        matrix.unpack().tolist()
        == matrix.access(np.arange(length)).tolist()
        == ids.tolist()
    )
    for token in {0, (1 << bits) - 1, 1 << bits, -1, *ids[:10].tolist()}:
        assert (
            matrix.occurrences(token).tolist() == np.flatnonzero(ids == token).tolist()
        )
        assert matrix.count(token, length // 3) == (ids[length // 3 :] == token).sum()


@pytest.mark.parametrize("name", [VOCABULARY, "word_bpe_49k.json"])
def test_batch_encoder_matches_reference_tokenizer(name):
    parts = [*"    \n\t\r\x1c\x85  　.'<1é中😀", "'s", "the", "er", "<|endoftext|>"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(5000)]
    encoder = BatchEncoder(get_tokenizer_path(name))
    assert encoder.encode(pa.array(texts)[1:]).to_pylist() == reference_token_ids(
        texts[1:], name
    )
    assert encoder.encode(pa.array([""])).to_pylist() == [[]]


def test_job_reports_offsets_and_checksums(spark, sample_dir, as_if_large):
    rows = sorted(read_sample_rows(sample_dir), key=lambda r: r["doc_id"])
    expected = []
    start = 0
    for row, ids in zip(rows, reference_token_ids(row["text"] for row in rows)):
        checksum = zlib.crc32(np.array([*ids, 2], "<u4"))
        expected.append((row["doc_id"], start, len(ids) + 1, checksum))
        start += len(ids) + 1
    assert collect_tuples(token_shard_digests(spark, sample_dir)) == expected


def test_reads_counts_and_searches_edge_case_rows_across_shards(
    odd_docs, tmp_path, as_if_large
):
    shard_dir = f"{tmp_path}/shards"
    shards = write_token_shards(
        odd_docs, shard_dir, get_tokenizer_path(VOCABULARY), shard_tokens=100
    )
    assert len(list(Path(shard_dir).glob("part-*"))) >= shards.shards.count() > 4

    stored = collect_tuples(shards.documents(), "start", "doc_id", "ids")
    actual = [
        (doc_id, np.frombuffer(token_bytes, "<u4").tolist())
        for _, doc_id, token_bytes in stored
    ]
    doc_ids, texts, *_ = zip(*make_edge_case_rows())
    assert sort_rows(actual) == sort_rows(
        zip(doc_ids, ([*tokens, 2] for tokens in reference_token_ids(texts)))
    )
    assert [doc_id for doc_id, _ in actual] == sorted(
        doc_ids, key=lambda n: (n is None, n)
    )

    stream = [
        (token, doc_id, offset)
        for doc_id, tokens in actual
        for offset, token in enumerate(tokens)
    ]
    assert len(shards) == len(stream)
    assert collect_tuples(shards.tokens(20, 300)) == [
        (n, stream[n][0]) for n in range(20, 300)
    ]
    assert collect_tuples(shards.counts([2, 50_000])) == [
        (2, len(doc_ids)),
        (50_000, 0),
    ]
    eos_positions = [
        (n, doc_id, offset)
        for n, (token, doc_id, offset) in enumerate(stream)
        if token == 2
    ]
    assert collect_tuples(shards.occurrences(2)) == eos_positions


def test_empty_input(no_docs, tmp_path):
    shards = write_token_shards(
        no_docs, f"{tmp_path}/shards", get_tokenizer_path(VOCABULARY)
    )
    assert len(shards) == 0
    assert shards.documents().isEmpty()
