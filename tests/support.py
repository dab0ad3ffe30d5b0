"""Helpers for building small inputs and comparing results."""

import json
import math
import os
import time
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickmart.functions.clock import epoch_ms
from tickmart.sources.schemas import SCHEMAS

# A Monday, at midnight UTC.
T0 = epoch_ms("2025-01-06")


def dataset(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def instant(millis: float) -> datetime:
    return datetime(1970, 1, 1) + timedelta(milliseconds=millis)


def tick(
    trade_id, symbol="ACME", price=100.0, volume=1.0, at=0, stored=None, conditions=()
) -> tuple:
    """Build a raw trade row. ``at`` (event time) and ``stored`` (ingestion time) are milliseconds after ``T0``."""
    ingested_ms = T0 + (at if stored is None else stored)
    ingested_at = instant(ingested_ms // 1000 * 1000)
    return (
        str(trade_id),
        symbol,
        float(price),
        float(volume),
        T0 + at,
        list(conditions),
        ingested_at,
    )


def make_frame_row(frame_id: int, *symbols: str, received: int = 0) -> tuple:
    """Build a synthetic trade frame with one tick per symbol. ``received`` is milliseconds after ``T0``."""
    ticks = [{"s": symbol, "p": 1, "v": 1, "t": T0} for symbol in symbols]
    return (
        frame_id,
        json.dumps({"type": "trade", "data": ticks}),
        instant(T0 + received),
    )


def create_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Create an Arrow table from rows. ``schema`` is a DDL string or the name of an input table."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows))


def write_landing_file(
    landing_dir: Path, table: str, rows: Iterable[Sequence], age_days: int = 0
) -> None:
    """Atomically add a Parquet file to a streaming source directory."""
    landing_dir.mkdir(exist_ok=True)
    pq.write_table(create_arrow_table(table, rows), landing_dir / ".landing")
    os.utime(landing_dir / ".landing", (time.time() - age_days * 86_400,) * 2)
    (landing_dir / ".landing").rename(
        landing_dir / f"{len(os.listdir(landing_dir)):04d}.parquet"
    )


def delete_last_commit(job_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    (commits_dir,) = job_dir.glob("**/_checkpoint/commits")
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda file: int(file.name))
    last_commit.unlink()
    (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to naive UTC datetimes."""
    table = _as_arrow(result)

    def to_naive_utc(value):
        if isinstance(value, datetime) and value.tzinfo:
            return value.astimezone(UTC).replace(tzinfo=None)
        return value

    return [
        tuple(map(to_naive_utc, row))
        for row in zip(*[column.to_pylist() for column in table.columns], strict=True)
    ]


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            if table_path.stem in sql:
                connection.execute(
                    f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'"
                )
        return pa.table(connection.sql(sql))


def assert_rows_equal(
    actual: DataFrame | Iterable,
    expected: DataFrame | Iterable,
    tolerance: float = 1e-9,
) -> None:
    """Assert that rows match in any order. Floats are compared within ``tolerance``, as summation order can vary."""

    def sort_rows(rows) -> list:
        def sort_key(row):
            non_floats = [repr(value) for value in row if not isinstance(value, float)]
            return non_floats, [value for value in row if isinstance(value, float)]

        return sorted(
            collect_rows(rows) if isinstance(rows, DataFrame | pa.Table) else rows,
            key=sort_key,
        )

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
        return left == right

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"\n got    {actual_row}\n wanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame | pa.Table, data_dir: str, sql: str) -> None:
    actual = _as_arrow(result)
    expected = run_sql(data_dir, sql)
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} instead of {expected.column_names}"
    assert_rows_equal(actual, expected, tolerance=1e-7)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result
