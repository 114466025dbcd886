"""Shared test helpers for building test data, querying DuckDB and comparing rows."""

import contextlib
import io
import math
import os
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.sources import files
from millrace.sources.catalog import SCHEMAS
from millrace.sources.table import Table


def data_dir(scale: str) -> str:
    """Return the directory of the shared dataset for the given scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def parse_utc(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def _arrow_table(schema: str, rows) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples or dicts, filling missing columns with null."""
    return spark.createDataFrame(_arrow_table(schema, rows))


def write_input(input_dir, name: str, rows) -> str:
    """Append rows to an input table as a new Parquet file and return ``input_dir``."""
    table = rows if isinstance(rows, pa.Table) else _arrow_table(SCHEMAS[name], rows)
    table_dir = Path(input_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")
    return str(input_dir)


def write_inputs(input_dir, **tables) -> str:
    """Call ``write_input`` for each table and return ``input_dir``."""
    for name, rows in tables.items():
        write_input(input_dir, name, rows)
    return str(input_dir)


def run_sql(sql: str, input_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``input_dir``."""
    with duckdb.connect(config={"threads": 2}) as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(input_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{source}'")
        return conn.sql(sql).to_arrow_table()


def _plain(value):
    if isinstance(value, dict):
        return tuple(map(_plain, value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_plain, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC)
    return float(value) if isinstance(value, Decimal) else value


def _sort_key(row: tuple):
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, tuple))
    ]
    return exact_values, [
        f"{value:.6e}" if isinstance(value, float) else repr(value) for value in row
    ]


def sorted_rows(result: DataFrame | pa.Table | list) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, converting arrays and structs to tuples too."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    rows = result.to_pylist() if isinstance(result, pa.Table) else result
    return sorted(map(_plain, rows), key=_sort_key)


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-7)
    return a == b


def assert_rows(actual, expected) -> None:
    """Assert that two results contain the same rows in any order, within floating-point tolerance."""
    actual_rows = sorted_rows(actual)
    expected_rows = sorted_rows(expected)
    mismatches = [
        (a, b) for a, b in zip(actual_rows, expected_rows) if not _close(a, b)
    ]
    diff = "".join(f"\n  got    {a}\n  wanted {b}" for a, b in mismatches[:3])
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}{diff}"
    assert not mismatches, f"{len(mismatches)} of {len(actual_rows)} rows differ{diff}"


def assert_matches_sql(result: DataFrame, sql: str, input_dir: str) -> None:
    """Assert that a result has the same columns and rows as the reference SQL run on the same input tables."""
    expected = run_sql(sql, input_dir)
    assert result.columns == expected.column_names
    assert_rows(result, expected)


def stored(spark: SparkSession, output_dir, name: str) -> DataFrame:
    """Read one of a job's output tables."""
    return Table(spark, f"{output_dir}/{name}").read()


@contextlib.contextmanager
def stopping_at(name: str) -> Iterator[None]:
    """Simulate a job crash just before any commit to the named table within this context."""
    original_publish = files.publish_text

    def publish_or_fail(spark: SparkSession, directory: str, *args: str) -> None:
        if f"/{name}/commits/" in directory:
            raise RuntimeError("stopped")
        original_publish(spark, directory, *args)

    with mock.patch.object(files, "publish_text", publish_or_fail):
        yield


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's formatted physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def _collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    sc = spark.sparkContext._jsc.sc()
    first_stage_id = sc.dagScheduler().nextStageId()
    action()
    sc.listenerBus().waitUntilEmpty()
    return [
        sc.statusStore().lastStageAttempt(i)
        for i in range(first_stage_id, sc.dagScheduler().nextStageId())
    ]


def count_io_rows(spark: SparkSession, action: Callable[[], object]) -> tuple[int, int]:
    """Run an action and return the number of rows read from and written to files, per Spark's task metrics."""
    stages = _collect_stage_metrics(spark, action)
    return sum(stage.inputRecords() for stage in stages), sum(
        stage.outputRecords() for stage in stages
    )


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the number of shuffle records written."""
    return sum(
        stage.shuffleWriteRecords() for stage in _collect_stage_metrics(spark, action)
    )
