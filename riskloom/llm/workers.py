"""Running this package's Python code in tasks."""

import io
import zipfile
from collections.abc import Callable, Iterator
from importlib.resources import files
from typing import Any
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from riskloom.llm.arrays import SLICE_BYTES, text_slices
from riskloom.llm.columns import text_or_empty
from riskloom.sources.storage import StoragePath, new_scratch_path

_SHIPPED_TO: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on all executors, also on those that replace lost ones."""
    if spark.sparkContext in _SHIPPED_TO:
        return
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        folders = [("riskloom", files("riskloom"))]
        for name, folder in folders:
            for entry in folder.iterdir():
                if entry.is_dir():
                    folders.append((f"{name}/{entry.name}", entry))
                elif entry.name.endswith(".py"):
                    archive.writestr(f"{name}/{entry.name}", entry.read_bytes())
    folder = new_scratch_path(spark)
    path = StoragePath(spark, f"{folder}/riskloom-{folder.rpartition('/')[2]}.zip")
    path.write_bytes(content.getvalue())
    spark.sparkContext.addPyFile(path.uri())
    _SHIPPED_TO.add(spark.sparkContext)


def apply_text_udf(
    spark: SparkSession,
    function: Callable[[Any, pa.StringArray], pa.Array],
    model: Any,
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """``function(model, texts)`` as a column over ``text``, in which null counts as empty.

    The function gets whole texts, about ``slice_bytes`` at a time, and returns a value for each.
    The model is broadcast, so its size must have a bound that doesn't depend on the corpus.
    """
    ship_library(spark)
    shared = spark.sparkContext.broadcast(model)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = text_slices(texts, slice_bytes)
            yield pa.concat_arrays([function(shared.value, part) for part in parts])

    apply.__name__ = function.__name__
    return arrow_udf(apply, result_type)(text_or_empty())
