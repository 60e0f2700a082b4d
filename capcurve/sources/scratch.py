"""Scratch folders for intermediate results, kept in shared storage to survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from capcurve.errors import MissingInputError
from capcurve.sources.files import Location

# Keep row groups small: a task reads them whole, and they are many times larger once decompressed.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": str(16 << 20)}


def is_local_mode(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_checkpoint_folder(spark: SparkSession) -> Location:
    """The application's folder under ``spark.checkpoint.dir``, ready for ``DataFrame.checkpoint``.

    Only a single-process session may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and not is_local_mode(spark):
            raise MissingInputError(
                "set spark.checkpoint.dir to a folder all executors share"
            )
        context.setCheckpointDir(checkpoint_dir or _get_process_temp_dir().name)
    return Location(spark, context.getCheckpointDir())


def create_scratch_folder(spark: SparkSession, label: str) -> Location:
    """Create a folder in shared storage that is deleted when the application exits."""
    folder = get_checkpoint_folder(spark) / f"{label}-{uuid.uuid4().hex}"
    fs, path = folder.hadoop()
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute ``df`` once by writing it to Parquet in a new scratch folder and reading it back.

    A checkpoint retains its plan's size estimate, and a join multiplies the estimates of its inputs. After a
    long chain of both, the estimate has millions of digits and query planning stalls. Parquet files report
    their actual size and, being columnar, take a fraction of a checkpoint's storage.
    """
    path = (create_scratch_folder(df.sparkSession, label) / "rows").path
    df.write.options(**PARQUET_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[Location]:
    """Yield a new scratch folder and delete it on exit, so streaming micro-batches do not leak files."""
    folder = create_scratch_folder(spark, label)
    fs, path = folder.hadoop()
    try:
        yield folder
    finally:
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)


@cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the process-wide temporary directory. The cached reference defers cleanup until Python exits."""
    return tempfile.TemporaryDirectory(prefix="capcurve-", ignore_cleanup_errors=True)
