"""Write and query a tokenised corpus stored as a folder of wavelet-matrix shards.

Each shard is a single-row, Zstandard-compressed Parquet file, so Spark commits it atomically on any
file system:

    part, part_start   range partition id, and the shard's token offset within that partition
    n_tokens           number of tokens in the shard
    doc_ids, doc_ends  ordered document ids, and their end offsets within the shard
    planes             wavelet matrix of the shard's tokens

Global positions are derived from per-partition token counts, so reads never shuffle tokens.
"""

from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.llm.byte_bpe import BatchEncoder
from tillhouse.llm.corpus import read_table, get_tokenizer_path, sanitized_text
from tillhouse.llm.ranges import constant_array
from tillhouse.llm.texts import as_array, split_by_bytes, split_buffer
from tillhouse.llm.wavelet import WaveletMatrix, build_planes
from tillhouse.session import get_run_folder

VOCABULARY = "byte_bpe_50k.json"
END_ID = 2
SHARD_TOKENS = 1 << 22
SHARD_SCHEMA = (
    "part int, part_start long, n_tokens long, doc_ids array<long>, doc_ends array<long>, "
    "planes array<binary>"
)
_BATCH_BYTES = 20 << 20


class Shard(NamedTuple):
    """A loaded shard. `start` is the global position of its first token."""

    start: int
    doc_ids: pa.Array
    doc_bounds: np.ndarray
    tokens: WaveletMatrix


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str | Path,
    eos_id: int = END_ID,
    shard_tokens: int = SHARD_TOKENS,
) -> "TokenShards":
    """Tokenise each document, append `eos_id`, and write shards to a new folder in `doc_id` order.

    A null or empty text produces only the EOS token. Null ids sort last, and duplicate rows are
    preserved. A shard ends with the document that brings it to `shard_tokens`, regardless of that
    document's length. Empty input produces a folder with no shards.
    """
    encoder = BatchEncoder(tokenizer_path)
    if not 0 <= eos_id < encoder.size:
        raise ValueError(f"the end id {eos_id} is not in the vocabulary")
    schema = to_arrow_schema(StructType.fromDDL(SHARD_SCHEMA))

    def build_shards(batches):
        partition_id = TaskContext.get().partitionId()
        start = 0
        for doc_ids, doc_ends, token_ids in _group_into_shards(
            _encode_batches(batches, encoder, eos_id), shard_tokens
        ):
            planes = build_planes(token_ids, (encoder.size - 1).bit_length())
            row = partition_id, start, len(token_ids), doc_ids, doc_ends, planes
            yield pa.record_batch([[value] for value in row], schema=schema)
            start += len(token_ids)

    sort_keys = F.asc_nulls_last("doc_id"), "tie_break"
    keyed_docs = docs.select(
        "doc_id", sanitized_text().alias("text"), F.xxhash64("text").alias("tie_break")
    )
    sorted_docs = keyed_docs.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    options = {
        "maxRecordsPerFile": 1,
        "compression": "zstd",
        "parquet.enable.dictionary": False,
    }
    sorted_docs.mapInArrow(build_shards, SHARD_SCHEMA).write.options(**options).parquet(
        folder
    )
    return TokenShards(docs.sparkSession, folder)


def _encode_batches(batches, encoder: BatchEncoder, eos_id: int) -> Iterator[tuple]:
    """Yield document ids, document end offsets and token ids for each batch."""
    for batch in batches:
        for sub_batch in split_by_bytes(batch, _BATCH_BYTES):
            encoded = encoder.encode(sub_batch["text"])
            doc_ends = encoded.offsets.to_numpy()[1:]
            token_ids = np.insert(encoded.values.to_numpy(), doc_ends, eos_id)
            yield sub_batch["doc_id"].to_pylist(), doc_ends + np.arange(
                1, len(doc_ends) + 1
            ), token_ids


def _group_into_shards(
    encoded_batches: Iterator[tuple], shard_tokens: int
) -> Iterator[tuple]:
    doc_ids = []
    doc_ends = np.zeros(0, np.int64)
    token_ids = np.zeros(0, np.uint8)
    for batch_doc_ids, batch_ends, batch_token_ids in encoded_batches:
        doc_ids = doc_ids + batch_doc_ids
        doc_ends = np.append(doc_ends, batch_ends + len(token_ids))
        token_ids = np.append(token_ids, batch_token_ids)
        while len(token_ids) >= shard_tokens:
            n_docs = np.searchsorted(doc_ends, shard_tokens) + 1
            n_tokens = doc_ends[n_docs - 1]
            yield doc_ids[:n_docs], doc_ends[:n_docs], token_ids[:n_tokens]
            doc_ids = doc_ids[n_docs:]
            doc_ends = doc_ends[n_docs:] - n_tokens
            token_ids = token_ids[n_tokens:]
    if doc_ids:
        yield doc_ids, doc_ends, token_ids


class TokenShards:
    """Reader for the output of `write_token_shards`. Positions are global offsets in the corpus."""

    def __init__(self, spark: SparkSession, folder: str):
        self.shards = spark.read.schema(SHARD_SCHEMA).parquet(folder)
        # Collects only one row per write task.
        tokens_by_partition = dict(
            self.shards.groupBy("part").sum("n_tokens").collect()
        )
        sizes = [
            tokens_by_partition.get(part, 0)
            for part in range(max(tokens_by_partition, default=0) + 1)
        ]
        self.part_starts = np.cumsum([0, *sizes]).tolist()

    def __len__(self) -> int:
        return self.part_starts[-1]

    def documents(self) -> DataFrame:
        """Return each document's `doc_id`, `start`, `n_tokens` and `ids` (little-endian uint32)."""

        def unpack_documents(shard: Shard):
            starts = shard.doc_bounds[:-1]
            token_ids = split_buffer(shard.tokens.unpack().astype("<u4"), starts)
            yield shard.doc_ids, shard.start + starts, np.diff(
                shard.doc_bounds
            ), token_ids

        return self._map(
            unpack_documents, "doc_id long, start long, n_tokens long, ids binary"
        )

    def tokens(self, start: int, end: int) -> DataFrame:
        """Return the `token` at each `position` in [start, end), loading only overlapping shards."""

        def read_tokens(shard: Shard):
            stop = min(end - shard.start, shard.tokens.length)
            positions = np.arange(max(start - shard.start, 0), stop)
            yield shard.start + positions, shard.tokens.access(positions)

        overlaps = (F.col("start") < end) & (F.col("start") + F.col("n_tokens") > start)
        return self._map(read_tokens, "position long, token long", overlaps)

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Return the number of `occurrences` of each given `token`."""

        def count_tokens(shard: Shard):
            yield tokens, [shard.tokens.count(token) for token in tokens]

        shard_counts = self._map(count_tokens, "token long, occurrences long")
        return shard_counts.groupBy("token").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def occurrences(self, token: int) -> DataFrame:
        """Return every `position` of a token, with its `doc_id` and `offset` in that document."""

        def locate_token(shard: Shard):
            positions = shard.tokens.occurrences(token)
            doc_indices = np.searchsorted(shard.doc_bounds, positions, "right") - 1
            yield shard.start + positions, shard.doc_ids.take(
                doc_indices
            ), positions - shard.doc_bounds[doc_indices]

        return self._map(locate_token, "position long, doc_id long, offset long")

    def _map(
        self, shard_fn: Callable, schema: str, shard_filter: Column | str = "true"
    ) -> DataFrame:
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        names = arrow_schema.names

        def process_batches(batches):
            for batch in batches:
                for start, n_tokens, doc_ids, doc_ends, planes in zip(*batch.columns):
                    tokens = WaveletMatrix(planes.as_py(), n_tokens.as_py())
                    shard = Shard(
                        start.as_py(),
                        doc_ids.values,
                        np.append(0, doc_ends.values),
                        tokens,
                    )
                    for columns in shard_fn(shard):
                        yield pa.record_batch(
                            list(map(as_array, columns, arrow_schema.types)), names
                        )

        partition_offset = F.get(constant_array(self.part_starts, "long"), "part")
        selected_shards = self.shards.withColumn(
            "start", partition_offset + F.col("part_start")
        ).where(shard_filter)
        columns = "start", "n_tokens", "doc_ids", "doc_ends", "planes"
        return selected_shards.select(*columns).mapInArrow(process_batches, schema)


def token_shard_digests(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token shards, then read back each one's token range and checksum."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer_path = get_tokenizer_path(VOCABULARY, tokenizer_dir)
    shards = write_token_shards(
        docs, folder or get_run_folder(spark, "token_shards"), tokenizer_path
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return shards.documents().select("doc_id", "start", "n_tokens", checksum)
