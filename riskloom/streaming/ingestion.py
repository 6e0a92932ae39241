"""Streaming jobs that ingest raw feeds into the processed tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.moments import total
from riskloom.operators.exports import (
    accepted_records,
    parse_lines,
    rejected_lines,
    skip_headers,
)
from riskloom.operators.reshape import union_by_name
from riskloom.schema import EVENT_TIME, PAYMENT_FIELDS
from riskloom.session import run_concurrently
from riskloom.sources.export_folder import add_line_numbers
from riskloom.sources.tables import create_local_table
from riskloom.streaming.runtime import StreamJob, deduplicate_stream

_FILE_STATS_SCHEMA = (
    "file_name string, n_accepted bigint, n_rejected bigint, n_skipped bigint, value_sum bigint, "
    "last_time timestamp_ntz"
)


class PaymentDeduplication(StreamJob):
    """Appends payments to ``payments``, dropping exact duplicates. Corrected payments are kept."""

    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        return [
            self._append(deduplicate_stream(stream.select(*PAYMENT_FIELDS)), "payments")
        ]

    def result(self) -> DataFrame:
        return self.output.read_log("payments")


class ExportIngestion(StreamJob):
    """Appends valid ``stream_export_text`` lines to ``payments`` and bad ones to ``quarantine``."""

    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        return [self._each_batch(stream, "exports", self._load)]

    def result(self) -> DataFrame:
        """Return each file's line counts by status, total spend and latest event time."""
        tables = [self.table(name) for name in ("payments", "quarantine", "skipped")]
        if not all(table.loads() for table in tables):
            return create_local_table(self.output.spark, [], _FILE_STATS_SCHEMA)
        payments, quarantine, skipped = (table.read() for table in tables)
        lines = union_by_name(
            payments.selectExpr(
                "file_name", "1L n_accepted", "abs_value value_sum", EVENT_TIME
            ),
            quarantine.selectExpr("file_name", "1L n_rejected"),
            skipped,
        )
        sums = [
            total(c).alias(c)
            for c in ("n_accepted", "n_rejected", "n_skipped", "value_sum")
        ]
        return lines.groupBy("file_name").agg(
            *sums, F.max(EVENT_TIME).alias("last_time")
        )

    def _load(self, batch_df: DataFrame, batch_id: str) -> bool:
        parsed = skip_headers(add_line_numbers(parse_lines(batch_df)))
        by_file = parsed.where("verdict = 'skipped'").groupBy("file_name")
        skipped = by_file.agg(count("*").alias("n_skipped"))
        appended = run_concurrently(
            self.output.spark,
            lambda: self.table("payments").append(accepted_records(parsed), batch_id),
            lambda: self.table("quarantine").append(rejected_lines(parsed), batch_id),
            lambda: self.table("skipped").append(skipped, batch_id),
        )
        return any(appended)
