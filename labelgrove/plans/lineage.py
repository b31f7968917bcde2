"""DataFrame materialization and lineage truncation. Results go to shared storage, so they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from labelgrove.errors import LabelgroveError
from labelgrove.sources import folders

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SCRATCH_DIR_NAME = f"scratch-{uuid.uuid4().hex}"
_folder_lock = threading.Lock()
# The path of each table written by ``stage`` or ``materialize``, and the tables of each active ``temporary_work``.
_stored_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_temporary_tables: ContextVar[tuple[list[DataFrame], ...]] = ContextVar(
    "temporary_tables", default=()
)


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``. Only local mode may leave that unset."""
    sc = spark.sparkContext
    with _folder_lock:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
            if not checkpoint_dir and not sc.master.startswith("local"):
                raise LabelgroveError(
                    f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
                )
            sc.setCheckpointDir(
                checkpoint_dir or tempfile.mkdtemp(prefix="labelgrove-")
            )
        return sc.getCheckpointDir()


def materialize(table: DataFrame) -> DataFrame:
    """Eagerly compute a table as a reliable checkpoint. Faster than ``stage``; intended for aggregates."""
    shared_folder(table.sparkSession)
    stored_df = table.checkpoint()
    return _register_stored_table(
        stored_df,
        stored_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get(),
    )


def stage(table: DataFrame) -> DataFrame:
    """Write a table to temporary Parquet files and read it back.

    Intended for wide rows, which Parquet stores far more compactly, and for loops that join a table with something
    derived from it: a checkpoint keeps the plan's size estimate, which would be squared on every iteration.
    """
    spark = table.sparkSession
    path = f"{shared_folder(spark)}/{_SCRATCH_DIR_NAME}/{uuid.uuid4().hex}"
    table.write.parquet(path)
    return _register_stored_table(spark.read.schema(table.schema).parquet(path), path)


def _register_stored_table(stored_df: DataFrame, path: str) -> DataFrame:
    _stored_paths[stored_df] = path
    for tables in _temporary_tables.get()[-1:]:
        tables.append(stored_df)
    return stored_df


def release(*tables: DataFrame) -> None:
    """Delete the files backing tables returned by ``stage`` or ``materialize``. Other tables are ignored."""
    for table in tables:
        if path := _stored_paths.pop(table, None):
            folders.remove(table.sparkSession, path)


def restage(previous_df: DataFrame, table: DataFrame) -> DataFrame:
    """Stage the next iteration's state, then release the previous one."""
    staged_df = stage(table)
    release(previous_df)
    return staged_df


def rematerialize(previous_df: DataFrame, table: DataFrame) -> DataFrame:
    """Checkpoint the next iteration's state, then release the previous one."""
    stored_df = materialize(table)
    release(previous_df)
    return stored_df


@contextmanager
def temporary_work() -> Iterator[None]:
    """On exit, release the tables this thread staged or materialized in the block, except via ``stage_result``."""
    token = _temporary_tables.set((*_temporary_tables.get(), tables := []))
    try:
        yield
    finally:
        _temporary_tables.reset(token)
        release(*tables)


def stage_result(table: DataFrame) -> DataFrame:
    """Stage the result of a ``temporary_work`` block. It outlives this block but is released by an enclosing one."""
    token = _temporary_tables.set(_temporary_tables.get()[:-1])
    try:
        return stage(table)
    finally:
        _temporary_tables.reset(token)


def drop_staged(spark: SparkSession) -> None:
    """Delete all files written by ``stage`` in this process, invalidating the DataFrames that read them."""
    if spark.sparkContext.getCheckpointDir() is not None:
        folders.remove(spark, f"{shared_folder(spark)}/{_SCRATCH_DIR_NAME}")


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation embedded in the plan, so reading it needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


@contextmanager
def cached[Table: (DataFrame, RDD)](table: Table) -> Iterator[Table]:
    """Persist a DataFrame or RDD for the duration of the block. Lost partitions are recomputed."""
    table.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        yield table
    finally:
        table.unpersist()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
