"""Helpers for building small test corpora. All of their text is synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT = pa.schema(
    {"doc_id": "int64", "text": "string", "lang": "string", "source": "string"}
)
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row_key document size node key score spans range content taken host toxic a.b".split()


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(
    seed: int, num_words: int, syllables: str = "th er an in on re ti ed ha st ou ly"
) -> str:
    """Generate text of random pseudo-words, deterministic for a given seed."""
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, blank and long texts, ties, duplicate rows and ids."""
    return [
        (1, None, "en", "web"),
        (2, "", None, "web"),
        (3, " \t\r\n", "en", None),
        (4, prose(4, 30_000), "en", "books"),
        (5, "x" * 20_000, "en", "books"),
        (6, prose(6, 40), "en", "web"),
        (6, prose(6, 40), "en", "web"),
        (6, prose(7, 40), "en", "web"),
        (7, prose(6, 40).replace(" ", " \n"), "en", None),
        (None, prose(6, 40), "en", "web"),
        (None, prose(8, 40), None, None),
        (None, None, None, None),
        (-8, "İß 😀 é\x00 ▁中文 <|endoftext|>   x ", "", ""),
        (9, "One", "en", "web"),
    ]


def documents(spark, rows, *, clashing: bool = False):
    """Build a DataFrame from (doc_id, text, lang, source) rows, padding short rows with nulls."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT.names, row)) for row in rows], DOCUMENT
    )
    for name in CONFLICTING_COLUMNS if clashing else ():
        table = table.append_column(name, pa.array(["extra"] * len(rows), pa.string()))
    return spark.createDataFrame(table).coalesce(3)


def read_sample_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    """Read a sample table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def get_component_min_ids(ids: list, is_linked) -> list:
    """Return the smallest non-null id in each row's connected component.

    `is_linked(i, j)` reports whether the rows at indices i and j share an edge.
    """
    labels = list(range(len(ids)))
    for i in range(len(ids)):
        for j in range(i):
            if labels[i] != labels[j] and is_linked(i, j):
                old_label = labels[i]
                labels = [
                    labels[j] if label == old_label else label for label in labels
                ]
    labeled_ids = [
        (label, row_id) for label, row_id in zip(labels, ids) if row_id is not None
    ]
    min_ids = dict(sorted(labeled_ids, reverse=True))
    return [min_ids.get(label) for label in labels]
