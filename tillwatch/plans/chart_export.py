"""Export the chart tables that can be built from the available inputs, along with an index."""

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.errors import InputError, MissingInputError
from tillwatch.functions.numeric import is_labelled
from tillwatch.functions.times import TIME_COLUMN
from tillwatch.operators import charts
from tillwatch.operators.core.frames import (
    existing_columns,
    create_local_dataframe,
    require_columns,
)
from tillwatch.operators.evaluation import CONFUSION_COLUMNS, evaluate_results
from tillwatch.operators.geodesy import MERCHANT, ROW_HOME
from tillwatch.operators.risk import (
    ANOMALY_RESULTS,
    CLASSIFIER_RESULTS,
    FLAG_RESULTS,
    assess_risk,
    describe_risk,
)
from tillwatch.operators.rules import check_rules
from tillwatch.operators.violations import rank_violations
from tillwatch.session import checkpoint_dataframe, map_concurrently
from tillwatch.settings import Settings
from tillwatch.sources.outputs import Output, publish

log = logging.getLogger(__name__)

Tables = Mapping[str, DataFrame | None]

INDEX_FIELDS = "chart_table string, row_count bigint, path string"


class ChartSpec(NamedTuple):
    """A table's builder function, its input tables and their required columns.

    If `any_one` is set, one valid input is sufficient and `build` receives None for missing inputs.
    """

    build: Callable[..., DataFrame]
    needs: Mapping[str, Sequence[str]]
    any_one: bool = False

    def apply(self, tables: Tables) -> DataFrame:
        """Build the table, raising `MissingInputError` if required inputs or columns are missing."""
        valid_inputs = dict.fromkeys(self.needs)
        errors = []
        for name, columns in self.needs.items():
            try:
                if tables.get(name) is None:
                    raise MissingInputError(f"{name}: not available")
                require_columns(tables[name], columns, name)
                valid_inputs[name] = tables[name]
            except MissingInputError as error:
                errors.append(str(error))
        if len(errors) >= (len(self.needs) if self.any_one else 1):
            raise MissingInputError("; ".join(errors))
        return self.build(*valid_inputs.values())


CHARTS = {
    "distance_histograms": ChartSpec(
        charts.distance_bins,
        {"checked_transactions": ["rule_triggered", *ROW_HOME, *MERCHANT]},
    ),
    "amount_histograms": ChartSpec(charts.amount_bins, {"transactions": ["amt"]}),
    "amount_box_stats": ChartSpec(charts.amount_box, {"transactions": ["amt"]}),
    "time_patterns": ChartSpec(
        charts.activity_by_time, {"transactions": [TIME_COLUMN]}
    ),
    "amount_distance_grid": ChartSpec(
        charts.amount_by_distance, {"transactions": ["amt", *ROW_HOME, *MERCHANT]}
    ),
    "amount_box_by_rule": ChartSpec(
        charts.amount_boxes_by_rule, {"flags": ["rule_flags", "amt"]}
    ),
    "violation_shares": ChartSpec(rank_violations, {"flags": ["rule_flags"]}),
    "trigger_rate_by_hour": ChartSpec(
        charts.hourly_trigger_rates, {"flags": [TIME_COLUMN, "rule_triggered"]}
    ),
    "score_histograms": ChartSpec(
        charts.score_bins,
        {
            "anomaly_scores": ["anomaly_score"],
            "classifier_scores": ["fraud_probability"],
            "assessment": ["risk_score"],
        },
        any_one=True,
    ),
    "score_amount_grids": ChartSpec(
        charts.amount_by_score,
        {
            "anomaly_scores": ["amt", *ANOMALY_RESULTS],
            "classifier_scores": ["amt", *CLASSIFIER_RESULTS],
        },
        any_one=True,
    ),
    "model_agreement": ChartSpec(
        charts.verdict_crosstab, {"score_pairs": ["anomaly", "predicted_fraud"]}
    ),
    "model_disagreements": ChartSpec(
        charts.disagreements,
        {
            "score_pairs": [
                "trans_num",
                "is_fraud",
                *ANOMALY_RESULTS,
                *CLASSIFIER_RESULTS,
            ]
        },
    ),
    "risk_scatter_sample": ChartSpec(
        charts.risk_scatter,
        {"assessment": ["trans_num", "amt", "risk_score", "risk_level"]},
    ),
    "risk_score_summary": ChartSpec(
        describe_risk, {"assessment": ["risk_score", "risk_level"]}
    ),
    "performance_comparison": ChartSpec(
        charts.compare_performance,
        {"evaluation": ["model", "precision", "recall", "f1_score", "auprc"]},
    ),
    "confusion_matrix_rf": ChartSpec(
        charts.classifier_confusion, {"evaluation": ["model", *CONFUSION_COLUMNS]}
    ),
}


def export_charts(
    inputs: Mapping[str, DataFrame],
    folder: str,
    settings: Settings = Settings(),
    wanted: Collection[str] = tuple(CHARTS),
) -> Output:
    """Write each requested chart table under its name, with an index as the main output table.

    Each input is optional: `transactions`, `accounts`, `flags`, `anomaly_scores` and
    `classifier_scores`. The `checked_transactions`, `score_pairs`, `assessment` and `evaluation`
    tables are derived from them unless provided. Charts with missing inputs are skipped with a
    warning.
    """
    if not inputs:
        raise InputError("no input for any chart")
    spark = next(iter(inputs.values())).sparkSession
    tables = _add_derived_tables(spark, inputs, settings)
    selected = [chart for chart in CHARTS.items() if chart[0] in wanted]

    with publish(spark, folder) as output:

        def export_chart(chart: tuple[str, ChartSpec]) -> tuple[str, int, str] | None:
            name = chart[0]
            table = _try_build_chart(tables, chart)
            if table is None:
                return None
            return (
                name,
                output.write_table(table, name).count(),
                f"{output.path}/{name}",
            )

        index = [
            entry for entry in map_concurrently(spark, export_chart, selected) if entry
        ]
        output.write_table(
            create_local_dataframe(spark, index, INDEX_FIELDS).coalesce(1)
        )
        output.write_report(
            {name: {"row_count": count, "path": path} for name, count, path in index}
        )
    return output


def _try_build_chart(
    tables: Tables, named_recipe: tuple[str, ChartSpec]
) -> DataFrame | None:
    name, spec = named_recipe
    try:
        return spec.apply(tables)
    except MissingInputError as error:
        log.warning("skipping %s: %s", name, error)
        return None


def _add_derived_tables(
    spark: SparkSession, inputs: Tables, settings: Settings
) -> Tables:
    """Add tables derived from the inputs. Risk assessment and evaluation share one results join."""
    score_columns = {
        "anomaly_scores": ["trans_num", *ANOMALY_RESULTS],
        "classifier_scores": ["trans_num", *CLASSIFIER_RESULTS],
    }

    def build_assessment(flags: DataFrame, *tables: DataFrame) -> DataFrame:
        projected = flags.select(
            *existing_columns(flags, ["trans_num", "amt", *FLAG_RESULTS])
        )
        return checkpoint_dataframe(assess_risk(projected, *tables, settings.risk))

    specs = {
        "checked_transactions": ChartSpec(
            partial(check_rules, settings=settings.rules),
            {"transactions": [], "accounts": []},
        ),
        "score_pairs": ChartSpec(
            lambda *dfs: checkpoint_dataframe(charts.join_model_scores(*dfs)),
            score_columns,
        ),
        "assessment": ChartSpec(
            build_assessment, {"flags": ["trans_num", *FLAG_RESULTS], **score_columns}
        ),
    }
    missing = {name: spec for name, spec in specs.items() if name not in inputs}
    derived = dict(
        zip(
            missing,
            map_concurrently(spark, partial(_try_build_chart, inputs), missing.items()),
        )
    )
    if derived.get("assessment") is not None and "evaluation" not in inputs:
        labelled = derived["assessment"].where(F.col("scored_by_both") & is_labelled())
        derived["evaluation"] = evaluate_results(labelled)
    return {**inputs, **derived}
