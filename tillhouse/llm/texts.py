"""Utilities for vectorised processing of whole texts in batches of bounded byte size."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.llm.corpus import sanitized_text

CODE_POINTS = 0x110000
BATCH_BYTES = 1 << 19
# Fibonacci hashing multiplier: an odd number near 2^64 / golden ratio, which mixes bits well.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def map_texts(
    df: DataFrame,
    passthrough_cols: Sequence[Column | str],
    batch_fn: Callable[[pa.Array], Sequence],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply `batch_fn` to `text`, returning `passthrough_cols` and then the columns in `schema`.

    `batch_fn` receives whole texts totalling about `batch_bytes`, with nulls replaced by empty
    strings. An oversized text is batched with at most `batch_bytes` of other text.
    """
    input_df = df.select(*passthrough_cols, sanitized_text().alias("text"))
    computed_schema = StructType.fromDDL(schema)
    output_schema = StructType(input_df.schema.fields[:-1] + computed_schema.fields)
    names = output_schema.names
    types = to_arrow_schema(computed_schema).types

    def process_batches(batches):
        for batch in batches:
            for sub_batch in split_by_bytes(batch, batch_bytes):
                computed_cols = map(as_array, batch_fn(sub_batch["text"]), types)
                yield pa.record_batch([*sub_batch.columns[:-1], *computed_cols], names)

    return input_df.mapInArrow(process_batches, output_schema)


def as_array(values, kind: pa.DataType) -> pa.Array:
    """Convert Python, NumPy or Arrow values to an Arrow array of type `kind`."""
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)


def split_by_bytes(
    batch: pa.RecordBatch, batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield consecutive slices with about `batch_bytes` of `text` each. Texts must be non-null."""
    sizes = pc.binary_length(batch["text"]).to_numpy()
    starts = np.unique(sizes_to_offsets(sizes)[:-1] // batch_bytes, return_index=True)[
        1
    ]
    for start, end in zip(starts, [*starts[1:], len(sizes)]):
        yield batch.slice(start, end - start)


def sizes_to_offsets(sizes) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def build_list_array(offsets: np.ndarray, values) -> pa.ListArray:
    """Build an Arrow list array from flat `values` and the offsets into them."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def concat_lists(lists: pa.ListArray, bounds: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive bounds into one list."""
    return build_list_array(lists.offsets.to_numpy()[bounds], lists.values)


def get_values_and_offsets(
    strings: pa.Array, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return a string or binary array's data as a flat `dtype` array, and the offsets into it."""
    binary = strings.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def split_buffer(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split `values` at `starts` into a zero-copy Arrow binary array."""
    offsets = np.append(starts, len(values)) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)


def build_character_table(predicate: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Build a code point lookup table from a NumPy string predicate such as `np.char.isalpha`."""
    return predicate(np.arange(CODE_POINTS, dtype=np.uint32).view("U1"))


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def hash_arrays(*arrays) -> np.ndarray:
    """Combine integer arrays into element-wise 64-bit hashes. The high bits are the best mixed."""
    state = np.zeros(1, np.uint64)
    for array in arrays:
        state = (state ^ (state >> np.uint64(29))) + np.asarray(array).astype(
            np.uint64, copy=False
        )
        state *= np.uint64(_HASH_MULTIPLIER)
    return state


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


class TextLayout:
    """Offsets of concatenated texts, with one separator position after each text."""

    def __init__(self, strings: Sequence[str]):
        self.bounds = sizes_to_offsets([len(text) + 1 for text in strings])

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def spans_by_text(
        self, starts: np.ndarray, ends: np.ndarray, *values
    ) -> list[list[tuple]]:
        """Group spans by text as (start, end, *values), with offsets relative to that text."""
        text_indices = self.text_of(starts)
        columns = (
            starts - self.bounds[text_indices],
            ends - self.bounds[text_indices],
            *values,
        )
        spans = [[] for _ in self.bounds[1:]]
        for text_idx, *span in zip(
            text_indices.tolist(), *(np.asarray(c).tolist() for c in columns)
        ):
            spans[text_idx].append(tuple(span))
        return spans


class CodePointBatch(TextLayout):
    """A batch of texts stored as one code point array, with a newline after each text."""

    def __init__(self, texts: pa.Array, *, lower: bool = False):
        strings = (pc.utf8_lower(texts) if lower else texts).to_pylist()
        super().__init__(strings)
        self.codes = to_code_points("\n".join([*strings, ""]))

    def hasher(self) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Return a function that maps (starts, ends) to polynomial hashes in O(1) per span."""
        size = len(self.codes)
        powers = np.cumprod(np.full(size, _HASH_MULTIPLIER, np.uint64))
        inverse_powers = np.cumprod(
            np.full(size, pow(_HASH_MULTIPLIER, -1, 1 << 64), np.uint64)
        )
        prefix_sums = np.zeros(size + 1, np.uint64)
        np.cumsum(powers * self.codes, out=prefix_sums[1:])
        return (
            lambda starts, ends: (prefix_sums[ends] - prefix_sums[starts])
            * inverse_powers[starts]
        )
