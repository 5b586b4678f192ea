"""Hadoop file system helpers and shared scratch storage."""

import hashlib
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Codec for incrementally written tables. Snappy compresses their IDs and JSON poorly.
COMPRESSION = "zstd"

_PUBLISH_LOCK = threading.Lock()


def _locate(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def make_directory(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents."""
    fs, hadoop_path = _locate(spark, path)
    fs.mkdirs(hadoop_path)


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def version(spark: SparkSession, path: str) -> str:
    """Hash the names, sizes and modification times of all files at or below the path."""
    fs, hadoop_path = _locate(spark, path)

    def iter_file_metadata(folder) -> Iterator[str]:
        for status in fs.listStatus(folder):
            if status.isDirectory():
                yield from iter_file_metadata(status.getPath())
            else:
                name = status.getPath().getName()
                yield f"{name} {status.getLen()} {status.getModificationTime()}"

    return hashlib.sha256(
        "\n".join(sorted(iter_file_metadata(hadoop_path))).encode()
    ).hexdigest()[:24]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish(spark: SparkSession, staged: str, path: str) -> None:
    """Atomically rename a staged file or directory to ``path``, which must not exist yet."""
    fs, source = _locate(spark, staged)
    _, target = _locate(spark, path)
    with _PUBLISH_LOCK:
        if not fs.exists(target) and fs.rename(source, target):
            return
    if fs.exists(target):
        raise FileExistsError(path)
    raise OSError(f"could not publish {staged} as {path}")


def create_file_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically, raising ``FileExistsError`` if it already exists."""
    staged = f"{path}.{uuid.uuid4().hex}.staged"
    fs, hadoop_path = _locate(spark, staged)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    publish(spark, staged, path)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="runledger-"))
    return sc.getCheckpointDir()


def _create_unique_dir(spark: SparkSession, purpose: str) -> str:
    path = f"{_get_checkpoint_root(spark)}/runledger-{purpose}-{uuid.uuid4().hex}"
    make_directory(spark, path)
    return path


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Make a new folder under ``spark.checkpoint.dir`` that lasts until the application ends."""
    scratch_dir = _create_unique_dir(spark, purpose)
    fs, hadoop_path = _locate(spark, scratch_dir)
    fs.deleteOnExit(hadoop_path)
    return scratch_dir


def resolve_output_dir(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if set, otherwise a new scratch directory for the job's tables."""
    return output or create_scratch_dir(spark, "output")


def write_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``<folder>/<name>.parquet``, which must not exist yet, and read it back."""
    path = f"{folder}/{name}.parquet"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back.

    This truncates the lineage, survives executor loss and gives Spark accurate size statistics.
    """
    return write_table(rows, create_scratch_dir(rows.sparkSession, "step"), "rows")


@contextmanager
def computed_once(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but clean up on block exit so streams do not leak scratch files."""
    scratch_dir = _create_unique_dir(rows.sparkSession, "batch")
    try:
        yield write_table(rows, scratch_dir, "rows")
    finally:
        fs, hadoop_path = _locate(rows.sparkSession, scratch_dir)
        fs.delete(hadoop_path, True)
