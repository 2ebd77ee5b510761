"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import io
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from threading import Lock
from uuid import uuid4
from zipfile import ZipFile

from pyspark.sql import DataFrame, SparkSession

from kilowatch.filesystem import HadoopPath
from kilowatch.session import is_local_mode

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_LIBRARY_ARCHIVE = "kilowatch-library.zip"
_LIBRARY_UPLOAD_LOCK = Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the application's checkpoint folder, created under ``spark.checkpoint.dir`` if needed.

    The setting is optional only in local mode, which falls back to local disk.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_path = spark.conf.get(SHARED_FOLDER_SETTING, None)
        sc.setCheckpointDir(configured_path or _create_local_folder(spark))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder in the shared folder. It lasts until the application ends."""
    return _create_temp_folder(spark, get_shared_folder(spark), prefix)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` so the result can be reused without recomputation.

    Unlike a cache, a checkpoint survives executor loss and truncates the lineage.
    """
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet, for iterative algorithms that join their own result.

    A checkpoint propagates its size estimate, which each join then squares. A Parquet table
    reports its actual size.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, 'table')}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the block. Lost partitions are recomputed from the lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def distribute_library(spark: SparkSession) -> None:
    """Ship this package to executors so Python tasks can import it where it is not installed."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _LIBRARY_UPLOAD_LOCK:
        is_shipped = any(name.endswith(_LIBRARY_ARCHIVE) for name in sc.listFiles)
        if package_dir.is_dir() and not is_shipped:
            path = f"{create_scratch_folder(spark, 'library')}/{_LIBRARY_ARCHIVE}"
            HadoopPath(spark, path).write_bytes(_zip_package(package_dir))
            sc.addPyFile(path)


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    return buffer.getvalue()


def _create_local_folder(spark: SparkSession) -> str:
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _create_temp_folder(
        spark, f"file:{Path(tempfile.gettempdir()).as_posix()}", "kilowatch"
    )


def _create_temp_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    path = f"{parent}/{prefix}-{uuid4().hex}"
    HadoopPath(spark, path).make_temporary_folder()
    return path
