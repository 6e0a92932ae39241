"""Runtime for checkpointed streaming jobs that restart without losing or duplicating rows.

These streams use no watermark: records can arrive weeks late, and none may be dropped.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from riskloom.functions.columns import lossless_string_exprs
from riskloom.sources.incremental_table import IncrementalTable
from riskloom.sources.storage import OutputFolder


class StreamJob:
    """Base class for streaming jobs that store their checkpoints and tables in one output folder.

    With a trigger ``interval``, such as '1 minute', the job runs until stopped. Without one, it
    processes the available data and terminates, which suits scheduled runs. In both modes, a
    restart resumes from the checkpoint.
    """

    def __init__(self, output: OutputFolder, interval: str | None = None):
        self.output = output
        self.interval = interval

    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        """Start processing ``stream`` and return the queries without blocking."""
        raise NotImplementedError

    def result(self) -> DataFrame:
        """Return the stored result as of the last completed micro-batch."""
        raise NotImplementedError

    def run(self, stream: DataFrame) -> DataFrame:
        """Process ``stream`` until all queries terminate and return the result."""
        queries = self.start(stream)
        try:
            running = queries
            while running:
                # Poll each query in turn so that the first failure is raised.
                running = [query for query in running if not query.awaitTermination(1)]
        finally:
            for query in queries:
                query.stop()
        return self.result()

    def table(self, name: str, keys: Sequence[str] = ()) -> IncrementalTable:
        """Return the named incremental table that the job writes micro-batches to."""
        return IncrementalTable(self.output.spark, self.output.path(name), keys)

    def _append(self, df: DataFrame, name: str) -> StreamingQuery:
        """Append to a Parquet sink, whose metadata log guarantees exactly-once writes."""
        return self._writer(df, name).format("parquet").start(self.output.path(name))

    def _upsert(
        self, aggregates: DataFrame, name: str, keys: Sequence[str]
    ) -> StreamingQuery:
        """Upsert only the groups updated by each micro-batch."""
        return self._each_batch(
            aggregates, name, self.table(name, keys).upsert, "update"
        )

    def _each_batch(
        self,
        df: DataFrame,
        name: str,
        write_batch: Callable[[DataFrame, str], bool],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Pass each micro-batch to ``write_batch``, which returns False if already written."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not write_batch(batch_df, str(batch_id)):
                # A replayed batch must still be evaluated so that the state store is updated.
                batch_df.write.format("noop").mode("append").save()

        return (
            self._writer(df, name)
            .outputMode(output_mode)
            .foreachBatch(process_batch)
            .start()
        )

    def _writer(self, df: DataFrame, name: str) -> DataStreamWriter:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint = self.output.path(f"checkpoints/{name}")
        return df.writeStream.trigger(**trigger).option(
            "checkpointLocation", checkpoint
        )


def deduplicate_stream(stream: DataFrame, key: str | None = None) -> DataFrame:
    """Deduplicate by ``key``, or by all columns, keeping the first row with no lateness limit.

    Without a key, rows are tracked by SHA-256 digest, which limits state to 32 bytes per row.
    Spark's streaming deduplication has no map-side combine, so each Arrow batch is deduplicated
    before the shuffle; a burst of retries would otherwise skew a single task.
    """
    if key is None:
        row_json_expr = (
            f"to_json(array({', '.join(lossless_string_exprs(stream).values())}))"
        )
        hashed = stream.selectExpr("*", f"unhex(sha2({row_json_expr}, 256)) AS _digest")
        return deduplicate_stream(hashed, "_digest").drop("_digest")

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])
