"""Streaming jobs that serve a risk model and update its Weight of Evidence (WoE) values."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.evidence import as_filled_category
from riskloom.models.serving import REQUEST_ID, score_requests
from riskloom.operators.customers import with_label
from riskloom.operators.evidence import with_smoothed_woe
from riskloom.operators.reshape import stack
from riskloom.schema import CUSTOMER, BEHAVIOUR_CATEGORIES, RISK_LABEL
from riskloom.sources.storage import OutputFolder
from riskloom.streaming.runtime import StreamJob, deduplicate_stream


class RequestScoring(StreamJob):
    """Scores deduplicated requests with the model at ``model_path`` and appends to ``answers``."""

    def __init__(
        self, output: OutputFolder, model_path: str, interval: str | None = None
    ):
        super().__init__(output, interval)
        self.model = PipelineModel.load(model_path)

    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        scored = score_requests(self.model, deduplicate_stream(stream, REQUEST_ID))
        responses = scored.select(REQUEST_ID, CUSTOMER, "verdict", "probability")
        return [self._append(responses, "answers")]

    def result(self) -> DataFrame:
        return self.output.read_log("answers")


class CategoryWeightOfEvidence(StreamJob):
    """Publishes the Weight of Evidence of payment categories, using each customer's stored label.

    Each micro-batch is pre-aggregated per customer before the label join to limit skew from hot
    keys. New totals change every weight, so each micro-batch overwrites the whole table.
    """

    def __init__(
        self, output: OutputFolder, labels: DataFrame, interval: str | None = None
    ):
        super().__init__(output, interval)
        self.labels = labels
        self._weights = self.table("weights")

    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        return [
            self._each_batch(
                stream.select(CUSTOMER, *BEHAVIOUR_CATEGORIES), "weights", self._add
            )
        ]

    def result(self) -> DataFrame:
        return self._weights.read()

    def _add(self, payments: DataFrame, batch_id: str) -> bool:
        labelled_counts = with_label(
            payments.groupBy(payments.columns).count(), self.labels
        )
        categories = {name: as_filled_category(name) for name in BEHAVIOUR_CATEGORIES}
        counts = stack(
            labelled_counts, categories, keep=["count", RISK_LABEL]
        ).selectExpr(
            "feature",
            "category",
            f"if({RISK_LABEL} = 0, count, 0) AS goods",
            f"if({RISK_LABEL} = 1, count, 0) AS bads",
        )
        if self._weights.loads():
            counts = counts.unionByName(self._weights.read().drop("woe"))
        totals = counts.groupBy("feature", "category").agg(
            F.sum("goods").alias("goods"), F.sum("bads").alias("bads")
        )
        weights = with_smoothed_woe(totals).select(*totals.columns, "woe")
        return self._weights.replace(weights, batch_id)
