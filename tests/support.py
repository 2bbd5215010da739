"""Test SparkSession setup and helpers for comparing job output with expected rows."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from tests.rows import RAW_TABLES
from tillhouse.session import build_session

# Columns that jobs generate at run time: timestamps, surrogate keys and batch metrics.
NONDETERMINISTIC_COLUMNS = {
    *("ingestion_timestamp", "processing_timestamp", "logged_at"),
    *("customer_key", "product_key", "place_key", "date_key"),
    *("batch_limit", "batch_count", "largest_batch"),
}

# Force large-data code paths on small inputs: shuffle joins, hot-key handling and many partitions.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.tillhouse.broadcastBytes": "0",
    "spark.tillhouse.hotKeyRows": "5",
}


def start_session():
    """Start a small local SparkSession. Test jobs are too short to benefit from the C2 JIT compiler."""
    c1_only_options = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    session = build_session(
        "tillhouse-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": c1_only_options,
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def collect_tuples(df, *columns: str) -> list[tuple]:
    """Collect a DataFrame, or the given columns, as tuples sorted with nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows) -> list[tuple]:
    """Sort tuples with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_data_file_mtimes(folder: str) -> dict[Path, int]:
    """Return the modification time of each data file under `folder`."""
    return {file: file.stat().st_mtime_ns for file in Path(folder).rglob("part-*")}


def read_stream_state(lake, stream_name: str, **options):
    """Read the state store from a stopped stream's checkpoint."""
    return (
        lake.spark.read.format("statestore")
        .options(**options)
        .load(lake.checkpoint(stream_name))
    )


def get_physical_plan(df) -> str:
    """Return a DataFrame's formatted physical plan, including full scan details."""
    explain_string = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain_string(df._jdf.queryExecution(), "formatted")


def run_sql(sql: str, data_dir, *extra_tables: str) -> pa.Table:
    """Run a DuckDB query over the raw tables and any `extra_tables` in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in (*RAW_TABLES, *extra_tables):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql).to_arrow_table()


def same_value(found, expected) -> bool:
    """Compare two values, treating NaNs as equal and tolerating floating-point error in sums."""
    if isinstance(found, float) and isinstance(expected, float):
        both_nan = math.isnan(found) and math.isnan(expected)
        return both_nan or math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected


def assert_same_rows(found: pa.Table, expected: pa.Table, tolerances=None) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring order.

    `tolerances` maps columns to a relative tolerance that 99% of rows must meet; an absolute error
    of 2 is always allowed. Nondeterministic columns present only in `found` must have no nulls.
    """
    tolerances = tolerances or {}
    for name in NONDETERMINISTIC_COLUMNS & set(found.column_names) - set(
        expected.column_names
    ):
        assert found[name].null_count == 0
        found = found.drop_columns(name)
    assert _get_column_types(found) == _get_column_types(expected)
    assert found.num_rows == expected.num_rows

    names = sorted(
        found.column_names,
        key=lambda n: (n in tolerances, _get_column_types(found)[n] == "double"),
    )
    sort_keys = [(name, "ascending") for name in names]
    found, expected = found.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in names:
        pairs = list(zip(found[name].to_pylist(), expected[name].to_pylist()))
        mismatches = [
            (i, *pair) for i, pair in enumerate(pairs) if not same_value(*pair)
        ]
        if name in tolerances:
            outliers = [
                (a, b)
                for _, a, b in mismatches
                if abs(a - b) > max(2, tolerances[name] * b)
            ]
            assert len(outliers) <= len(pairs) / 100, (name, outliers[:5])
        else:
            assert not mismatches, (
                name,
                mismatches[:5],
                found.slice(mismatches[0][0], 1).to_pylist(),
            )


def _get_column_types(table: pa.Table) -> dict[str, str]:
    return {field.name: str(field.type).partition("[")[0] for field in table.schema}
