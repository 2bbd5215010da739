"""N-best SentencePiece encoding of whole documents, and decoding.

A document's lattice splits into segments (mostly words) that no piece crosses, and each distinct
segment is solved once per batch. The document's N best paths can differ from the best path only in
the N - 1 segments with the smallest margin to their second-best path, so A* search runs only on
those. Runners-up are returned as edits to the best path to avoid copying the full id sequence.
"""

import math
from functools import cache
from heapq import nsmallest
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tillhouse.llm.corpus import read_table, get_tokenizer_path
from tillhouse.llm.lattice import Lattice
from tillhouse.llm.texts import (
    to_code_points,
    concat_lists,
    map_texts,
    sizes_to_offsets,
    get_values_and_offsets,
    split_buffer,
)

VOCABULARY = "piece_bpe_32k.model"
N_BEST = 4
SPACE_MARK = "▁"

_COST_PER_NAT = 1_000_000
_UNKNOWN_PENALTY = 10
_RANK_OFFSET = 100
_MAX_WORD_LENGTH = 48
_BATCH_BYTES = 3 << 20
_ENCODED_SCHEMA = (
    "ids array<int>, score double, runners_up array<struct<score: double, "
    "edits: array<struct<at: int, replaces: int, ids: array<int>>>>>, round_trip boolean"
)


class PieceModel:
    """A SentencePiece model loaded from a file, with a log-probability for each piece.

    Unigram models provide these directly. BPE models only have merge ranks, so their probabilities
    are derived from the Zipf-Mandelbrot law. The best path then encodes the same text with the same
    vocabulary as greedy merging, but may use different pieces.
    """

    def __init__(self, path: str | Path):
        self.processor = model = SentencePieceProcessor(
            model_proto=Path(path).read_bytes()
        )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        byte_ids = [i for i in range(len(model)) if model.is_byte(i)]
        id_to_piece = {
            i: model.id_to_piece(i).replace(SPACE_MARK, " ") for i in normal_ids
        }
        costs = [
            round(-score * _COST_PER_NAT)
            for score in self._log_probabilities(normal_ids)
        ]
        self.lattice = Lattice(
            dict(zip(id_to_piece.values(), zip(normal_ids, costs))),
            byte_ids,
            model.unk_id(),
            max(costs) + _UNKNOWN_PENALTY * _COST_PER_NAT,
        )
        id_to_piece[model.unk_id()] = model.decode([model.unk_id()])
        surfaces = [id_to_piece.get(i, "").encode() for i in range(len(model))]
        for byte, piece_id in enumerate(byte_ids):
            surfaces[piece_id] = bytes([byte])
        self.surfaces = pa.array(surfaces, pa.binary())
        self.prefix = " " if model.normalize("a").startswith(SPACE_MARK) else ""

    def _log_probabilities(self, ids: list[int]) -> list[float]:
        try:
            self.processor.nbest_encode("a", nbest_size=1)
        except RuntimeError:
            weights = 1 / (np.arange(len(ids)) + _RANK_OFFSET)
            return np.log(weights / weights.sum()).tolist()
        return [self.processor.get_score(i) for i in ids]

    def normalise(self, text: str) -> str:
        """Apply the model's normalization, keeping literal space marks if nothing else changes."""
        normalized = self.processor.normalize(text).replace(SPACE_MARK, " ")
        original = self.prefix + text
        return (
            original if normalized == original.replace(SPACE_MARK, " ") else normalized
        )

    def encode(self, texts: list[str], n_best: int) -> tuple[pa.ListArray, list, list]:
        """Return each text's best ids, their log-probability, and runners-up as (score, edits)."""
        texts = list(map(self.normalise, texts))
        codes = to_code_points("".join(texts))
        text_offsets = sizes_to_offsets(list(map(len, texts)))
        is_boundary = self.lattice.cuts(codes)
        is_boundary[text_offsets[text_offsets < len(codes)]] = True
        starts = np.flatnonzero(is_boundary)
        words = split_buffer(codes, starts).dictionary_encode()
        word_offsets = np.searchsorted(starts, text_offsets)
        best_ids, costs, margins = self._best_paths(words.dictionary)
        word_ids = words.indices.to_numpy()
        encoded_words = best_ids.take(words.indices)
        id_offsets = encoded_words.offsets.to_numpy()

        @cache
        def get_alternatives(word_id: int) -> list[tuple]:
            best = best_ids[word_id].as_py()
            others = (
                path
                for path in self._paths(words.dictionary[word_id])
                if path[1] != best
            )
            return [
                (cost - costs[word_id], len(best), ids)
                for cost, ids in islice(others, n_best - 1)
            ]

        scores, runners_up = [], []
        for start, end in pairwise(word_offsets):
            beam = [(costs[word_ids[start:end]].sum(), [])]
            for pos in start + _smallest_indices(
                margins[word_ids[start:end]], n_best - 1
            ):
                candidates = [
                    (
                        cost + extra_cost,
                        [
                            *edits,
                            (id_offsets[pos] - id_offsets[start], num_replaced, ids),
                        ],
                    )
                    for cost, edits in beam
                    for extra_cost, num_replaced, ids in get_alternatives(word_ids[pos])
                ]
                beam = nsmallest(n_best, beam + candidates)
            scores.append(-beam[0][0] / _COST_PER_NAT + 0.0)
            runners_up.append(
                [(-cost / _COST_PER_NAT, edits) for cost, edits in beam[1:]]
            )
        return concat_lists(encoded_words, word_offsets), scores, runners_up

    def _paths(self, word: pa.Scalar):
        return self.lattice.paths(word.as_py().decode("utf-32-le"))

    def _best_paths(
        self, words: pa.Array
    ) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
        """Return each word's best ids, their cost, and the margin to the second-best path."""
        best_ids, costs, second_costs = self.lattice.best_paths(
            *get_values_and_offsets(words, np.uint32), _MAX_WORD_LENGTH
        )
        row_indices = np.arange(len(words))
        fallback_ids = []
        for i in np.flatnonzero(np.isinf(costs)):
            paths = self._paths(words[i])
            (costs[i], ids), (second_costs[i], _) = next(paths), next(
                paths, (math.inf, [])
            )
            row_indices[i] = len(words) + len(fallback_ids)
            fallback_ids.append(ids)
        best_ids = pa.concat_arrays(
            [best_ids, pa.array(fallback_ids, best_ids.type)]
        ).take(row_indices)
        return best_ids, costs, second_costs - costs

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each id list, treating null lists as empty and null or invalid ids as unknown."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        valid_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self.surfaces)),
            flat_ids,
            self.lattice.unknown_id,
        )
        data, offsets = get_values_and_offsets(self.surfaces.take(valid_ids))
        text_offsets = offsets[sizes_to_offsets(ids.value_lengths().fill_null(0))]
        text_bytes = (
            data[start:end].tobytes() for start, end in pairwise(text_offsets)
        )
        return [
            text.decode(errors="replace").removeprefix(self.prefix)
            for text in text_bytes
        ]


def _smallest_indices(values: np.ndarray, count: int) -> np.ndarray:
    """Return the sorted indices of the `count` smallest values."""
    if len(values) <= count:
        return np.arange(len(values))
    return np.sort(np.argpartition(values, count)[:count])


def encode_pieces(
    docs: DataFrame, model: PieceModel, n_best: int = N_BEST
) -> DataFrame:
    """Encode the full text of each document into up to `n_best` most probable segmentations.

    Returns one row per input row, including duplicates and null ids: `doc_id`, the best `ids`,
    their `score` (a log-probability), `runners_up`, and `round_trip` (whether the ids decode back
    to the text). Each runner-up has a `score` and `edits`; an edit substitutes its `ids` for
    `replaces` ids of the best path, starting at index `at`. Null or empty text has no ids and score
    0. Ties are broken deterministically. Empty input gives empty output.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")

    def encode_batch(batch: pa.Array):
        texts = batch.to_pylist()
        ids, scores, runners_up = model.encode(texts, n_best)
        return (
            ids,
            scores,
            runners_up,
            [a == b for a, b in zip(model.decode(ids), texts)],
        )

    return map_texts(docs, ["doc_id"], encode_batch, _ENCODED_SCHEMA, _BATCH_BYTES)


def explode_segmentations(encoded: DataFrame) -> DataFrame:
    """Return one row per segmentation: `doc_id`, zero-based `rank`, `score` and the full `ids`."""

    def apply_edit(ids: Column, edit: Column) -> Column:
        suffix = F.slice(ids, edit["at"] + edit["replaces"] + 1, F.size(ids))
        return F.concat(F.slice(ids, 1, edit["at"]), edit["ids"], suffix)

    def expand_path(path: Column) -> Column:
        ids = F.aggregate(F.reverse(path["edits"]), F.col("ids"), apply_edit)
        return F.struct(path["score"].alias("score"), ids.alias("ids"))

    paths = F.concat(
        F.array(F.struct("score", "ids")), F.transform("runners_up", expand_path)
    )
    ranked = encoded.select("doc_id", F.posexplode(paths).alias("rank", "path"))
    return ranked.select("doc_id", "rank", "path.*")


def decode_pieces(ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of ids to text. Control ids are skipped and invalid bytes become U+FFFD."""

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return pa.array(model.decode(id_lists), pa.string())

    return decode(ids)


def piece_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the four best segmentations of each document, with a round-trip decoding check."""
    model = PieceModel(get_tokenizer_path(VOCABULARY, tokenizer_dir))
    return encode_pieces(read_table(spark, data_dir, "documents"), model)
