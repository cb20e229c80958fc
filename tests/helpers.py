"""Test helpers for writing small input tables and comparing results with DuckDB."""

import csv
import math
import threading
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from headline_signals.sources.outputs import JobFolder, VersionedOutput
from headline_signals.sources.schemas import INPUT_TABLES

SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "BOOLEAN": "boolean",
}


def append_input_file(data_dir, name, rows):
    """Add one Parquet file to an input table. ``rows`` is an Arrow table, or tuples in the declared column order."""
    if not isinstance(rows, pa.Table):
        schema = to_arrow_schema(StructType.fromDDL(INPUT_TABLES[name]))
        rows = pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        )
    table_dir = Path(data_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        rows, table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )
    return str(data_dir)


def run_duckdb(data_dir, query):
    """Run a DuckDB query against the input tables in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection.execute(query)


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-13)
    return left == right


def assert_rows_equal(df, expected):
    """Assert that ``df`` has exactly the expected rows in any order, with a float tolerance for summation order."""
    actual_rows = sorted(map(tuple, df.collect()), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    mismatches = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows, strict=False)
        if len(a) != len(b) or not all(map(_values_equal, a, b))
    ]
    assert mismatches[:3] == []
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(df, data_dir, query):
    """Assert that ``df`` matches the DuckDB query's schema and rows, and return the row count."""
    cursor = run_duckdb(data_dir, query)
    assert df.dtypes == [
        (name, SPARK_TYPES[str(dtype)]) for name, dtype, *_ in cursor.description
    ]
    expected = cursor.fetchall()
    assert_rows_equal(df, expected)
    return len(expected)


def read_output(spark, out_dir, name):
    """Read a job's output table."""
    return VersionedOutput(spark, f"{out_dir}/{name}").read()


def get_output_version(spark, out_dir, name):
    """Return an output's latest version number."""
    return VersionedOutput(spark, f"{out_dir}/{name}").latest().number


def reported(spark, out_dir, report_name):
    """Return the metrics that a job recorded under ``report_name``."""
    return JobFolder(spark, out_dir, "test").reported(report_name)


def read_csv_export(spark, out_dir, name, subdir="."):
    """Read a CSV export with Python's ``csv`` module in filename order, and return its header and records."""
    headers, records = set(), []
    for path in sorted(
        Path(VersionedOutput(spark, f"{out_dir}/{name}").current_path(), subdir).glob(
            "part-*.csv"
        )
    ):
        with path.open(newline="", encoding="utf-8") as file:
            header, *rows = csv.reader(file)
        headers.add(",".join(header))
        records += rows
    assert len(headers) == 1
    return headers.pop(), records


def macro_f1(pairs):
    """Compute macro-F1 for (true label, prediction) pairs directly from its definition."""
    pairs = list(pairs)
    labels = {label for pair in pairs for label in pair}
    scores = [
        2 * pairs.count((label, label)) / sum(pair.count(label) for pair in pairs)
        for label in labels
    ]
    return sum(scores) / len(scores)


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def count_scans(df, substring):
    """Count the scans in a DataFrame's analyzed plan, cached or not, that read a path containing ``substring``."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    scans = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    )
    return sum(
        any(substring in path for path in scan.relation().inputFiles())
        for scan in scans
    )


@contextmanager
def counted_passes(spark):
    """Track Spark actions, yielding a function that counts those that read a path containing a given substring."""
    input_files, df_class = [], type(spark.range(0))

    def track_inputs(action):
        def wrapper(target, *args, **kwargs):
            input_files.append(
                (target if isinstance(target, df_class) else target._df).inputFiles()
            )
            return action(target, *args, **kwargs)

        return wrapper

    actions = {
        df_class: ["collect", "count", "isEmpty", "toArrow"],
        DataFrameWriter: ["csv", "parquet"],
    }
    with pytest.MonkeyPatch.context() as patch:
        for cls, method_names in actions.items():
            for name in method_names:
                patch.setattr(cls, name, track_inputs(getattr(cls, name)))
        yield lambda substring: sum(
            any(substring in path for path in paths) for paths in input_files
        )


@contextmanager
def peak_cached_bytes(spark):
    """Poll Spark's cache, yielding a function that returns the peak size in bytes of data cached in this context."""

    def get_cached_rdd_sizes():
        infos = spark.sparkContext._jsc.sc().getRDDStorageInfo()
        return {info.id(): info.memSize() + info.diskSize() for info in infos}

    baseline = get_cached_rdd_sizes()
    totals = [0]
    stop_event = threading.Event()

    def poll_cache_size():
        while not stop_event.wait(0.02):
            totals.append(
                sum(
                    size
                    for rdd_id, size in get_cached_rdd_sizes().items()
                    if rdd_id not in baseline
                )
            )

    poll_thread = threading.Thread(target=poll_cache_size)
    poll_thread.start()
    try:
        yield lambda: max(totals)
    finally:
        stop_event.set()
        poll_thread.join()
