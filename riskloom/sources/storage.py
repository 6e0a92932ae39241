"""Shared storage: scratch space, checkpoints and job output folders."""

import json
import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator
from functools import partial
from typing import Any

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession

from riskloom.session import run_concurrently

log = logging.getLogger(__name__)

# Marker file that Spark creates in the output folder after a successful write.
_SUCCESS_MARKER = "_SUCCESS"
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may go without one; it gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="riskloom-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path on shared storage."""
    return f"{get_shared_folder(spark)}/riskloom/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage, so it is computed once and survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame, **options: str) -> DataFrame:
    """Like ``materialize``, but as Parquet, which provides column pruning and size statistics.

    ``options`` are passed to the Parquet writer.
    """
    return _write_and_read(df, new_scratch_path(df.sparkSession), **options)


class StoragePath:
    """A path on any Hadoop file system, used for small files that aren't tables."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def uri(self) -> str:
        """Return the absolute, URL-encoded URI, as Spark reports it in ``_metadata.file_path``."""
        qualified_path = self._fs.makeQualified(self._path).toString()
        return self._jvm.org.apache.hadoop.fs.Path(qualified_path).toUri().toString()

    def count_matches(self) -> int:
        """Count the files that match this path as a glob pattern."""
        return len(self._fs.globStatus(self._path) or ())

    def matching_names(self) -> list[str]:
        """Return the names of the files and folders that match this path as a glob pattern."""
        return [
            status.getPath().getName()
            for status in self._fs.globStatus(self._path) or ()
        ]

    def read_json(self) -> Any:
        stream = self._fs.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, content: Any) -> None:
        self.write_bytes(json.dumps(content).encode("ascii"))

    def write_bytes(self, content: bytes) -> None:
        """Create the file atomically, so readers never see a partial write. Fail if it exists."""
        temp_path = self._jvm.org.apache.hadoop.fs.Path(
            self._path.getParent(), f".{uuid.uuid4().hex}"
        )
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(self._path.toString())


class OutputFolder:
    """Versioned storage for a job's named tables and models.

    Nothing is overwritten. Every write goes to a new folder ``<name>/v<number>`` and supersedes
    the previous version only once it is complete, so a failed rerun does not affect readers.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or new_scratch_path(spark)).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def current(self, name: str) -> str | None:
        """Return the path of the latest complete version of a table or model, or None."""
        return next(self._complete_versions(name), None)

    def new_version(self, name: str) -> str:
        """Return the path for the next version without creating it."""
        return self.path(f"{name}/v{max(self._version_numbers(name), default=0) + 1}")

    def read(self, name: str) -> DataFrame:
        """Read the latest complete version of the table."""
        if (folder := self.current(name)) is None:
            raise FileNotFoundError(f"{self.path(name)} has no complete version")
        return self.spark.read.parquet(folder)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as a new version of the whole table and read it back."""
        folder = self.new_version(name)
        stored_df = _write_and_read(df, folder)
        log.info("Wrote %s", folder)
        return stored_df

    def write_all(self, **tables: DataFrame) -> list[DataFrame]:
        """Write several tables concurrently using ``write``."""
        return run_concurrently(
            self.spark, *[partial(self.write, *entry) for entry in tables.items()]
        )

    def write_partitions(
        self, name: str, df: DataFrame, partition_by: str
    ) -> DataFrame:
        """Replace only the partitions present in ``df``, and return the full updated table."""
        writer = df.write.options(**_SUCCESS_MARKER_OPTIONS).partitionBy(partition_by)
        writer.parquet(self.new_version(name))
        reader = self.spark.read.schema(df.drop(partition_by).schema)
        return reader.parquet(*self.current_partitions(name).values())

    def current_partitions(self, name: str) -> dict[str, str]:
        """Map each partition of a table to its folder in the latest version that contains it."""
        folders = {}
        for version_path in self._complete_versions(name):
            for partition in StoragePath(
                self.spark, f"{version_path}/*=*"
            ).matching_names():
                folders.setdefault(partition, f"{version_path}/{partition}")
        return folders

    def append(self, name: str, df: DataFrame) -> None:
        """Append ``df`` to a log, which is an unversioned Parquet folder."""
        df.write.mode("append").parquet(self.path(name))

    def read_log(self, name: str) -> DataFrame:
        """Read all rows written to the log by ``append`` or a streaming query."""
        return self.spark.read.parquet(self.path(name))

    def save_model(self, name: str, model: MLWritable) -> str:
        """Save a fitted stage or pipeline, and return the path to load it from."""
        folder = self.new_version(name)
        model.save(folder)
        StoragePath(self.spark, f"{folder}/{_SUCCESS_MARKER}").write_json({})
        log.info("Saved %s", folder)
        return folder

    def _version_numbers(self, name: str) -> list[int]:
        folders = StoragePath(self.spark, self.path(f"{name}/v*")).matching_names()
        return [int(folder[1:]) for folder in folders if folder[1:].isdecimal()]

    def _complete_versions(self, name: str) -> Iterator[str]:
        for version in sorted(self._version_numbers(name), reverse=True):
            folder = self.path(f"{name}/v{version}")
            if StoragePath(self.spark, f"{folder}/{_SUCCESS_MARKER}").exists():
                yield folder


class ResumableRun:
    """A sequence of stages, each writing a table, that resumes from the first incomplete stage."""

    def __init__(self, output: OutputFolder):
        self._output = output
        self._resuming = True

    def stage(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Read the stage's table if it and all earlier stages are complete; otherwise rebuild it."""
        self._resuming = self._resuming and self._output.current(name) is not None
        if self._resuming:
            log.info("Stage %s is already finished", name)
            return self._output.read(name)
        return self._output.write(name, build())


def _write_and_read(df: DataFrame, folder: str, **options: str) -> DataFrame:
    writer = (df.coalesce(1) if df.isLocal() else df).write
    writer.options(**_SUCCESS_MARKER_OPTIONS, **options).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
