"""Label co-occurrence counts, computed without exploding baskets into pairs."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_co_occurrences(baskets: DataFrame, block_size: int = 1024) -> DataFrame:
    """Return the number of `baskets` containing each label pair, with `label_a` <= `label_b`.

    The input has one column, an array of distinct string labels from a catalogue such as brands. A
    label paired with itself gives that label's frequency. Each task multiplies a batch's binary
    incidence matrix by its transpose, so only partial counts are shuffled. The product is computed
    `block_size` labels at a time, which bounds task memory regardless of catalogue size.
    """

    def count_pairs(batches):
        for batch in batches:
            label_lists = batch.column(0)
            encoded = label_lists.flatten().dictionary_encode()
            labels, codes = encoded.dictionary, encoded.indices.to_numpy()
            basket_indices = pc.list_parent_indices(label_lists).to_numpy()

            def build_block(start):
                mask = (codes >= start) & (codes < start + block_size)
                matrix = np.zeros(
                    (len(label_lists), min(block_size, len(labels) - start))
                )
                matrix[basket_indices[mask], codes[mask] - start] = 1
                return matrix

            for start_a in range(0, len(labels), block_size):
                left = build_block(start_a)
                for start_b in range(start_a, len(labels), block_size):
                    counts = (
                        np.triu(left.T @ left)
                        if start_b == start_a
                        else left.T @ build_block(start_b)
                    )
                    a, b = np.nonzero(counts)
                    arrays = [
                        labels.take(a + start_a),
                        labels.take(b + start_b),
                        np.int64(counts[a, b]),
                    ]
                    yield pa.record_batch(arrays, names=["a", "b", "baskets"])

    partial_counts = baskets.mapInArrow(count_pairs, "a string, b string, baskets long")
    pair = F.least("a", "b").alias("label_a"), F.greatest("a", "b").alias("label_b")
    return partial_counts.groupBy(*pair).agg(F.sum("baskets").alias("baskets"))
