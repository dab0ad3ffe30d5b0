"""Readers for a dataset: a directory with one ``<table>.parquet`` file or directory per input table."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickmart.operators.ordering import spread
from tickmart.session import configure
from tickmart.sources import files
from tickmart.sources.schemas import SCHEMAS
from tickmart.sources.table import Table

DEFAULT_BATCH_BYTES = 64 * 2**30

# By default Spark skips files over a week older than the newest one, which can miss restored or copied files.
_UNLIMITED_FILE_AGE = "36500000d"
# Only the latest snapshot is used, so a stream can safely read duplicate rows from these tables.
_SNAPSHOT_TABLES = ("raw_price_targets", "raw_recommendations")
_PAYLOAD_ID_COLUMNS = {
    "feed_frames": "frame_id",
    "target_responses": "response_id",
    "rating_responses": "response_id",
}


def table_path(data_dir: str, table: str) -> str:
    """Return the path of an input table in a dataset."""
    return f"{data_dir}/{table}.parquet"


def read_files(
    spark: SparkSession, path: str, table: str, file_format: str = "parquet"
) -> DataFrame:
    """Read ``path`` with the declared schema of ``table``. For a :class:`Table`, read only committed rows."""
    if Table(spark, path).exists():
        return (
            Table(spark, path).read().select(StructType.fromDDL(SCHEMAS[table]).names)
        )
    return configure(spark).read.schema(SCHEMAS[table]).format(file_format).load(path)


def read_payloads(
    spark: SparkSession, path: str, table: str, file_format: str = "parquet"
) -> DataFrame:
    """Read landed frames or responses, repartitioning them for decoding if needed."""
    return _repartition_for_decoding(
        read_files(spark, path, table, file_format), path, table
    )


def stream_files(
    spark: SparkSession,
    path: str,
    table: str,
    file_format: str = "parquet",
    batch_bytes: int | None = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Read a directory or a single file as a stream with the declared schema of ``table``.

    For a :class:`Table` of trades or frames, the stream reads only the currently committed rows; a restart
    picks up later appends. See :func:`validate_append_only_source` for how replaced rows are handled.
    """
    source = path
    if table not in _SNAPSHOT_TABLES and Table(spark, path).exists():
        source = f"{path}/{{{','.join(Table(spark, path).folders()) or 'write_id='}}}"
    return _repartition_for_decoding(
        read_file_stream(spark, source, SCHEMAS[table], file_format, batch_bytes),
        path,
        table,
    )


def validate_append_only_source(
    spark: SparkSession, path: str, manifest_dir: str
) -> None:
    """Refuse to go on following a :class:`Table` in which rows were replaced, since they would count twice.

    ``record_folder`` keeps the table's folders as of each start.
    """
    current_dirs = Table(spark, path).folders()
    manifests = files.list_matching_names(spark, f"{manifest_dir}/*.json")
    previous_dirs = (
        json.loads(files.read_text(spark, f"{manifest_dir}/{manifests[-1]}"))
        if manifests
        else []
    )
    if not set(previous_dirs) <= set(current_dirs):
        raise ValueError(
            f"rows of {path} were replaced after they had been read: build a new live table"
        )
    if previous_dirs != current_dirs:
        files.create_text_atomically(
            spark,
            f"{manifest_dir}/{len(manifests):010d}.json",
            json.dumps(current_dirs),
        )


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    batch_bytes: int | None = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Stream each existing and new file at ``path`` once, regardless of its modification time.

    A backlog is processed oldest file first, in micro-batches of about ``batch_bytes`` and at least one file.
    With ``batch_bytes=None``, each micro-batch includes all available files.
    """
    parent, separator, name = path.rpartition("/")
    # The file source rejects a single-file path unless it is written as a glob pattern.
    source = f"{parent}{separator}{{{name}}}" if files.is_file(spark, path) else path
    reader = configure(spark).readStream.schema(schema).format(file_format)
    if batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return reader.load(source, recursiveFileLookup=True, maxFileAge=_UNLIMITED_FILE_AGE)


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Load a table from a dataset."""
    return read_files(spark, table_path(data_dir, table), table)


def load_payloads(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Load a dataset's landed frames or responses for decoding."""
    return read_payloads(spark, table_path(data_dir, table), table)


def follow(
    spark: SparkSession,
    data_dir: str,
    table: str,
    batch_bytes: int | None = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Read a table from a dataset as a stream."""
    return stream_files(
        spark, table_path(data_dir, table), table, batch_bytes=batch_bytes
    )


def _repartition_for_decoding(df: DataFrame, path: str, table: str) -> DataFrame:
    """Repartition a single file's JSON payloads across all cores, as decoding costs far more than the shuffle.

    A directory of landed files is already read in parallel and is never shuffled.
    """
    if table in _PAYLOAD_ID_COLUMNS and files.is_file(df.sparkSession, path):
        return spread(df, _PAYLOAD_ID_COLUMNS[table])
    return df
