"""A Parquet table with atomic, idempotent incremental loads, applied one at a time."""

import uuid
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_set, expr, pmod, struct
from pyspark.sql.types import StructType

from riskloom.operators.joins import fits_broadcast
from riskloom.operators.partitioning import fits_one_task, repartition_by_size
from riskloom.sources.storage import StoragePath, materialize_as_parquet

# Files are sorted by a hash bucket of the key, so that Parquet's page indexes can skip buckets.
_N_BUCKETS = 4096


class _Part(NamedTuple):
    """A data folder. If ``overrides`` is set, it supersedes earlier rows with the same keys."""

    folder: str
    overrides: bool


class IncrementalTable:
    """A table that writes each load to new folders and records them in a small commit file.

    Readers use the latest commit, so a partially written load is invisible and safe to retry. A
    load writes only the keys it contains; parts are compacted once their count exceeds
    ``max_parts``. Data files are never modified or deleted, and concurrent writers are not
    supported. Write methods do nothing and return False if the load id has already been applied.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        max_parts: int = 12,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.max_parts = max_parts

    def loads(self) -> list[str]:
        """Return the ids of the applied loads, oldest first."""
        return self._last_commit()["loads"]

    def live_folders(self) -> list[str]:
        """Return the folders in the latest commit. A retention policy may expire the others."""
        return [f"{self.path}/{part.folder}" for part in self._last_commit()["parts"]]

    def n_stored_rows(self) -> int:
        """Count rows in the live folders, including superseded ones, as a cheap upper bound."""
        parts = self._last_commit()["parts"]
        return self._count(parts) if parts else 0

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        commit = self._last_commit()
        if not commit["loads"]:
            raise FileNotFoundError(f"No load has been applied to {self.path}")
        return self._read(commit["parts"], StructType.fromJson(commit["schema"]))

    def replace(self, df: DataFrame, load_id: str) -> bool:
        """Replace the table's contents with ``df``."""
        return self._apply(load_id, df.schema, lambda existing_parts: [self._write(df)])

    def append(self, df: DataFrame, load_id: str) -> bool:
        """Append ``df`` to a table without keys."""
        return self._apply(
            load_id,
            df.schema,
            lambda existing_parts: [*existing_parts, self._write(df)],
        )

    def upsert(self, df: DataFrame, load_id: str) -> bool:
        """Upsert ``df``, superseding all existing rows with matching keys without reading them."""
        return self._apply(
            load_id,
            df.schema,
            lambda existing_parts: [*existing_parts, self._write(df, overrides=True)],
        )

    def merge(
        self,
        df: DataFrame,
        load_id: str,
        combine: Callable[[DataFrame], DataFrame],
        estimate_rows: Callable[[], int] | None = None,
    ) -> bool:
        """Insert rows with new keys; for matched keys, ``combine`` the existing and incoming rows.

        Only buckets touched by the load are read. Their key columns are probed with the incoming
        keys, and full rows are fetched only for matches. Unmatched rows are not shuffled as long
        as the measured size of those keys is small enough to broadcast.

        Partitions are sized by row count. Pass ``estimate_rows`` to avoid evaluating ``df`` just
        to count it.
        """

        def add_parts(existing_parts: list[_Part]) -> list[_Part]:
            parts = [
                *existing_parts,
                self._write(df, n_rows=(estimate_rows or df.count)()),
            ]
            if not existing_parts:
                return parts
            incoming_df = self._scan(parts[-1:], df.schema)
            buckets = ", ".join(
                map(str, [-1, *incoming_df.agg(collect_set("_bucket")).first()[0]])
            )
            bucket_filter = f"_bucket IN ({buckets}) OR _bucket IS NULL"
            candidate_df = self._scan(parts, df.schema).where(bucket_filter)
            existing_keys = candidate_df.where(f"_part < {len(existing_parts)}").select(
                self.keys
            )
            n_rows = self._count(parts)
            key_matches = self._having_keys(
                existing_keys, incoming_df.select(self.keys), n_rows
            )
            keys_to_merge = materialize_as_parquet(key_matches.distinct())
            n_keys = keys_to_merge.count()
            matched_df = self._having_keys(candidate_df, keys_to_merge, n_rows)
            matched_df = self._current(
                matched_df, parts, min(n_keys * len(parts), n_rows)
            )
            return [
                *parts,
                self._write(combine(matched_df), overrides=True, n_rows=n_keys),
            ]

        return self._apply(load_id, df.schema, add_parts)

    def _apply(
        self,
        load_id: str,
        schema: StructType,
        update_parts: Callable[[list[_Part]], list[_Part]],
    ) -> bool:
        last_commit = self._last_commit()
        if load_id in last_commit["loads"]:
            return False
        parts = update_parts(last_commit["parts"])
        if len(parts) > self.max_parts:
            parts = self._compact(parts, schema)
        load_ids = [*last_commit["loads"], load_id]
        commit = {"loads": load_ids, "parts": parts, "schema": schema.jsonValue()}
        self._commit_file(len(load_ids)).write_json(commit)
        return True

    def _compact(self, parts: list[_Part], schema: StructType) -> list[_Part]:
        """Compact the parts, rewriting the base only once the deltas reach half its row count."""
        base, deltas = parts[:1], parts[1:]
        n_base_rows = self._count(base)
        n_delta_rows = self._count(deltas)
        if 2 * n_delta_rows < n_base_rows:
            overrides = any(part.overrides for part in deltas)
            return [
                *base,
                self._write(self._read(deltas, schema), overrides, n_delta_rows),
            ]
        return [
            self._write(self._read(parts, schema), n_rows=n_base_rows + n_delta_rows)
        ]

    def _write(self, df: DataFrame, overrides: bool = False, n_rows: int = 0) -> _Part:
        """Write a new part. Without ``n_rows``, rows are sorted within their existing partitions."""
        folder = f"part-{uuid.uuid4().hex}"
        if self.keys:
            bucket = pmod(
                F.hash(*[col(key).cast("string") for key in self.keys]), _N_BUCKETS
            )
            df = repartition_by_size(
                df.withColumn("_bucket", bucket), n_rows, "_bucket"
            )
            df = df.sortWithinPartitions("_bucket")
        df.write.parquet(f"{self.path}/{folder}")
        return _Part(folder, overrides)

    def _scan(self, parts: Sequence[_Part], schema: StructType) -> DataFrame:
        reader = self.spark.read.schema(StructType([*schema]).add("_bucket", "integer"))
        scans = [
            reader.parquet(f"{self.path}/{folder}").selectExpr(
                "*", f"{index} AS _part", f"{overrides and index > 0} AS _overrides"
            )
            for index, (folder, overrides) in enumerate(parts)
        ]
        return reduce(DataFrame.union, scans)

    def _count(self, parts: Sequence[_Part]) -> int:
        return self._scan(parts, StructType()).count()

    def _read(self, parts: Sequence[_Part], schema: StructType) -> DataFrame:
        return self._current(self._scan(parts, schema), parts)

    def _current(
        self, df: DataFrame, parts: Sequence[_Part], n_rows: int | None = None
    ) -> DataFrame:
        """Drop superseded rows. ``n_rows`` is the size of ``df`` (default: all rows in ``parts``)."""
        if any(part.overrides for part in parts[1:]):
            n_rows = self._count(parts) if n_rows is None else n_rows
            override_keys = df.where("_overrides").select(*self.keys, "_part")
            if fits_one_task(n_rows):
                df = self._join(df, override_keys, "anti", "own._part < other._part")
            elif fits_broadcast(override_keys):
                df = self._join(
                    df, broadcast(override_keys), "anti", "own._part < other._part"
                )
            else:
                by_key = self._by_key(override_keys, n_rows).groupBy("_key")
                latest_overrides = by_key.agg(F.max("_part").alias("_last")).hint(
                    "merge"
                )
                df = self._by_key(df, n_rows).join(latest_overrides, "_key", "left")
                df = df.where("_last IS NULL OR _part >= _last").drop("_key", "_last")
        return df.drop("_part", "_overrides", "_bucket")

    def _having_keys(self, df: DataFrame, keys: DataFrame, n_rows: int) -> DataFrame:
        """Semi-join ``df``, which has about ``n_rows`` rows, to the materialized ``keys`` table."""
        if fits_broadcast(keys):
            return self._join(df, broadcast(keys), "semi")
        distinct_keys = (
            self._by_key(keys, n_rows).select("_key").distinct().hint("merge")
        )
        return self._by_key(df, n_rows).join(distinct_keys, "_key").drop("_key")

    def _by_key(self, df: DataFrame, n_rows: int) -> DataFrame:
        """Repartition one side of a large join by ``_key``, a null-safe struct join key.

        The join must be inner or outer, since Spark pushes semi and anti joins below a repartition.
        """
        return repartition_by_size(
            df.withColumn("_key", struct(*self.keys)), n_rows, "_key"
        )

    def _join(
        self, left: DataFrame, right: DataFrame, how: str, *conditions: str
    ) -> DataFrame:
        key_conditions = [f"own.{key} <=> other.{key}" for key in self.keys]
        condition = expr(" AND ".join([*key_conditions, *conditions]))
        return left.alias("own").join(right.alias("other"), condition, how)

    def _last_commit(self) -> dict:
        version = self._commit_file("*").count_matches()
        commit = (
            self._commit_file(version).read_json()
            if version
            else {"loads": [], "parts": []}
        )
        return commit | {"parts": [_Part(*part) for part in commit["parts"]]}

    def _commit_file(self, version: int | str) -> StoragePath:
        return StoragePath(self.spark, f"{self.path}/_commits/{version}.json")
