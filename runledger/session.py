"""SparkSession configuration for these jobs, and helpers that work with any session."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from runledger.sources import files

# Adaptive query execution (AQE) measures each side of a join, broadcasts it if it is small, and
# otherwise splits partitions skewed by a hot run, host or target.
SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 partitions Spark would otherwise average shuffle block sizes, which hides skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_SHIP_PACKAGE_LOCK = threading.Lock()


def get_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with ``SPARK_CONF``. If ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName("runledger").config(
        map={**SPARK_CONF, **(extra_conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting a Python worker."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, unless it was already shipped as an archive."""
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    archive_name = f"{package_dir.name}.zip"
    with _SHIP_PACKAGE_LOCK:
        if not package_dir.is_dir() or any(
            path.endswith(archive_name) for path in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{files.create_scratch_dir(spark, 'package')}/{archive_name}"
        files.create_file_atomically(spark, path, buffer.getvalue())
        sc.addPyFile(path)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    The actions inherit the caller's job group, so stopping a stream cancels them too. All actions
    finish before the first failure is raised.
    """
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [pool.submit(inherit_properties(action)) for action in actions]
    return [future.result() for future in futures]
