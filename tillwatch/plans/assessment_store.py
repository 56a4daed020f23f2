"""Latest risk assessment per transaction, updated incrementally from new or reprocessed results."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.operators.core.frames import require_columns, union_all
from tillwatch.operators.risk import with_risk
from tillwatch.session import checkpoint_dataframe
from tillwatch.settings import RiskSettings
from tillwatch.sources.stored_tables import KeyedTable, content_digest

# Maps the struct column holding each result table's latest row to its risk signal field.
_SIGNALS = {
    "latest_flag": "rule_triggered",
    "latest_anomaly": "anomaly_score",
    "latest_classifier": "fraud_probability",
}


class AssessmentStore:
    """Store for each transaction's latest row from every result table, plus the derived risk.

    Merges keep the highest (`run_id`, `row_no`) from each table, so batch order and size do not
    affect the result. Scores that arrive before their flags are retained until the flags arrive.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: RiskSettings = RiskSettings()
    ):
        self.table = KeyedTable(spark, folder, ["trans_num"])
        self._settings = settings

    def apply(
        self,
        flags: DataFrame,
        anomaly_scores: DataFrame,
        classifier_scores: DataFrame,
        batch_id: str,
    ) -> None:
        """Upsert a batch of results, skipping it if `batch_id` is already committed."""
        if self.table.has_batch(batch_id):
            return
        tables = zip((flags, anomaly_scores, classifier_scores), _SIGNALS, strict=True)
        merged = _get_latest_results(
            union_all(_as_struct(table, name) for table, name in tables)
        )
        if self.table.exists():
            merged = checkpoint_dataframe(merged)
            merged = _get_latest_results(union_all([merged, self.table.lookup(merged)]))
        signals = {
            signal: F.col(struct_name)[signal]
            for struct_name, signal in _SIGNALS.items()
        }
        filled = merged.withColumns(signals).fillna(0, ["rule_triggered"])
        self.table.upsert(with_risk(filled, self._settings), batch_id)

    def apply_in_batches(
        self,
        flags: DataFrame,
        anomaly_scores: DataFrame,
        classifier_scores: DataFrame,
        batches: int = 3,
    ) -> None:
        """Process a backlog in `run_id` ranges, skipping committed batches on restart."""
        tables = (flags, anomaly_scores, classifier_scores)
        backlog = union_all(
            table.select(F.lit(name).alias("source"), "run_id", "row_no")
            for table, name in zip(tables, _SIGNALS, strict=True)
        )
        summary = backlog.agg(
            F.min("run_id"), F.max("run_id"), content_digest(*backlog.columns)
        )
        min_run, max_run, digest = summary.fillna(0).first()
        bounds = [
            min_run - 1 + (max_run + 1 - min_run) * i // batches
            for i in range(batches + 1)
        ]
        for lower, upper in pairwise(bounds):
            in_range = F.col("run_id").between(lower + 1, upper)
            batch_id = f"runs-{lower + 1}-to-{upper}-{digest}"
            self.apply(*(table.where(in_range) for table in tables), batch_id)

    def current(self) -> DataFrame:
        """Return the current assessment for each transaction whose flags have arrived."""
        return (
            self.table.read()
            .withColumn("flag_run_id", F.col("latest_flag.run_id"))
            .where(F.col("flag_run_id").isNotNull())
            .select(
                "trans_num",
                "flag_run_id",
                *_SIGNALS.values(),
                "risk_score",
                "risk_level",
            )
        )


def _as_struct(results: DataFrame, name: str) -> DataFrame:
    fields = ["run_id", "row_no", _SIGNALS[name]]
    require_columns(results, ["trans_num", *fields], f"table of {_SIGNALS[name]}")
    return results.select("trans_num", F.struct(*fields).alias(name))


def _get_latest_results(candidates: DataFrame) -> DataFrame:
    return candidates.groupBy("trans_num").agg(
        *[F.max(name).alias(name) for name in _SIGNALS]
    )
