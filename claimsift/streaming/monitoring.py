"""Streaming jobs that evaluate external risk scores and rank claims for review."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from claimsift.functions.basic import year_month
from claimsift.functions.metrics import DEFAULT_THRESHOLD, ConfusionMatrix
from claimsift.operators import evaluation
from claimsift.operators.ordering import top_per_group
from claimsift.operators.review import LIST_LENGTH
from claimsift.sources.outputs import OutputFolder
from claimsift.sources.versioned import VersionedTable
from claimsift.streaming.job import StreamJob
from claimsift.streaming.repeats import without_repeats

_MONTH = "scored_month"


class MonthlyConfusion(StreamJob):
    """Joins the score stream with the ``audits`` stream and maintains monthly confusion matrices.

    A claim's score and audit may arrive in either order, with any delay between them.
    """

    keeps_state = True

    def __init__(self, output: OutputFolder, audits: DataFrame):
        super().__init__(output)
        self.verdicts = evaluation.filter_decided_claims(audits).select(
            "claim_id", "verdict"
        )
        self.table = VersionedTable(output / "confusion_counts", [_MONTH])

    def prepare(self, stream: DataFrame) -> DataFrame:
        scores = _with_scored_month(stream.filter(col("score").isNotNull()))
        return without_repeats(scores, "claim_id").join(self.verdicts, "claim_id")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.table.commit(batch_id, lambda: self._totals(batch))

    def result(self) -> DataFrame:
        f1 = ConfusionMatrix.from_columns().f1.alias("fraud_f1")
        return self.table.read().select(_MONTH, "tp", "fp", "fn", "tn", f1)

    def _totals(self, batch: DataFrame) -> DataFrame:
        counts = evaluation.confusion_counts(batch, "verdict", "score", [_MONTH])
        if not self.table.versions():
            return counts
        by_month = counts.unionByName(self.table.read()).groupBy(_MONTH)
        return by_month.agg(
            *(F.sum(field).alias(field) for field in ConfusionMatrix._fields)
        )


class ReviewQueue(StreamJob):
    """Maintains each month's top-scoring claims. A late score is ranked in the month it was scored.

    An evicted claim can never re-enter the queue, so the queue is the only state needed.
    """

    def __init__(self, output: OutputFolder, length: int = LIST_LENGTH):
        super().__init__(output)
        self.length = length
        self.table = VersionedTable(output / "review_queue", [_MONTH, "queue_rank"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _with_scored_month(stream.filter(col("score") > DEFAULT_THRESHOLD))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.table.commit(batch_id, lambda: self._best(batch))

    def result(self) -> DataFrame:
        return self.table.read().select(_MONTH, "queue_rank", "claim_id", "score")

    def _best(self, candidates: DataFrame) -> DataFrame:
        if self.table.versions():
            candidates = candidates.unionByName(self.table.read().drop("queue_rank"))
        order_by = [desc("score"), "claim_id"]
        return top_per_group(
            candidates.distinct(), [_MONTH], order_by, self.length, "queue_rank"
        )


def _with_scored_month(scores: DataFrame) -> DataFrame:
    return scores.select(year_month("scored_at").alias(_MONTH), "claim_id", "score")
