"""Test that exact deduplication matches grouping by text, regardless of range partitioning."""

import hashlib
import re
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.llm.documents import documents, make_edge_case_rows, prose
from tests.support import assert_same_rows, sort_rows, get_physical_plan, collect_tuples
from tillhouse.llm import exact_dedup
from tillhouse.llm.exact_dedup import (
    EXACT_DUPLICATES_SQL,
    exact_duplicates,
    find_exact_duplicates,
)
from tillhouse.session import written

RESULT_COLUMNS = "doc_id", "keep_id", "group_size", "kept", "text_sha256"


def reference_duplicate_groups(rows) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    result = []
    for text, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        digest = hashlib.sha256(text.encode()).hexdigest()
        result += [
            (doc_id, ids[0], len(ids), n == 0, digest) for n, doc_id in enumerate(ids)
        ]
    return sort_rows(result)


def test_job_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(EXACT_DUPLICATES_SQL).to_arrow_table()
    assert_same_rows(exact_duplicates(spark, sample_dir).toArrow(), expected)


@pytest.mark.parametrize("ranges", [1, 20])
def test_edge_case_rows(odd_docs, ranges):
    assert collect_tuples(
        find_exact_duplicates(odd_docs, ranges), *RESULT_COLUMNS
    ) == reference_duplicate_groups(make_edge_case_rows())


def test_empty_input(no_docs):
    assert find_exact_duplicates(no_docs).isEmpty()


def test_hot_key_is_split_across_ranges_in_one_shuffle_without_python_udfs(
    spark, monkeypatch
):
    written_dfs = []
    monkeypatch.setattr(
        exact_dedup, "written", lambda df: written_dfs.append(df) or written(df)
    )
    prefix = prose(0, 50)
    rows = [(900 - n, prefix + ("" if n % 2 else f" {n % 200}")) for n in range(900)]
    assert collect_tuples(
        find_exact_duplicates(documents(spark, rows), 9), *RESULT_COLUMNS
    ) == reference_duplicate_groups(rows)

    (runs_df,) = written_dfs
    assert runs_df.groupBy("range").count().agg(F.max("count")).first()[0] < 200
    assert len(re.findall(r"\(\d+\) Exchange", get_physical_plan(runs_df))) == 1
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(runs_df))
