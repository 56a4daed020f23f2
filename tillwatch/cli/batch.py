"""CLI commands for batch jobs."""

from tillwatch.cli.call import CommandContext, Command
from tillwatch.errors import InputError
from tillwatch.plans import (
    assessment,
    detection,
    ingest,
    merchant_review,
    modelling,
    scoring,
)
from tillwatch.plans.account_store import AccountStore
from tillwatch.plans.assessment_store import AssessmentStore
from tillwatch.plans.chart_export import export_charts
from tillwatch.plans.flag_report import run_flag_analysis
from tillwatch.plans.flag_store import FlagStore
from tillwatch.plans.steps import CHART_INPUTS, HISTORY, RESULTS
from tillwatch.plans.workflow import Workflow
from tillwatch.sources.company_list import load_companies
from tillwatch.sources.outputs import Output
from tillwatch.sources.tables import load_available_tables
from tillwatch.sources.transaction_files import read_lines

_RUN_INPUTS = (*HISTORY, "companies", *RESULTS)


def _run_pipeline(call: CommandContext) -> Output:
    """Run the full pipeline from transactions to reports, or only the selected steps."""
    workflow = Workflow(
        call.spark, call.paths(*_RUN_INPUTS), call.args.output, call.settings
    )
    workflow.run(call.args.steps, call.args.resume)
    return workflow.output("run")


def _check_rules(call: CommandContext) -> Output:
    """Check every transaction against the fraud rules."""
    input_dfs = call.tables("transactions", "accounts")
    return detection.run_rule_check(*input_dfs, call.args.output, call.settings.rules)


def _score_anomalies(call: CommandContext) -> Output:
    """Score transactions with the anomaly model."""
    (transactions_df,) = call.tables("transactions")
    retrain = call.args.retrain or not call.args.model
    return detection.run_anomaly_detection(
        transactions_df,
        call.args.output,
        call.model_folder(),
        call.settings.anomaly,
        retrain,
    )


def _classify(call: CommandContext) -> Output:
    """Train the classifier on labelled transactions, or score unlabelled data with a saved model."""
    output_dir = call.args.output
    settings = call.settings.classifier
    return detection.run_classifier(
        *call.history(), output_dir, call.model_folder(), settings, call.args.score_only
    )


def _score_raw_files(call: CommandContext) -> Output:
    """Score raw CSV files with the rules and both saved models, without retraining."""
    args, (accounts_df,) = call.args, call.tables("accounts")
    lines_df = read_lines(call.spark, args.files)
    model_dirs = (args.anomaly_model, args.classifier_model)
    return scoring.score_raw_files(
        lines_df, accounts_df, *model_dirs, args.output, call.settings
    )


def _integrate(call: CommandContext) -> Output:
    """Merge flags and both models' scores into a risk assessment."""
    return assessment.run_integration(
        *call.tables(*RESULTS), call.args.output, call.settings.risk
    )


def _evaluate(call: CommandContext) -> Output:
    """Evaluate all detectors against the fraud labels, using the stored assessment if provided."""
    result_dfs = call.tables(*RESULTS)
    include_curves = call.settings.reports.curves
    if call.args.assessment:
        assessment_df = load_available_tables(call.spark, call.paths("assessment")).get(
            "assessment"
        )
        return assessment.run_stored_evaluation(
            *result_dfs, assessment_df, call.args.output, include_curves
        )
    return assessment.run_evaluation(
        *result_dfs, call.args.output, call.settings.risk, include_curves
    )


def _analyze_flags(call: CommandContext) -> Output:
    """Summarize the rule flags."""
    (flags_df,) = call.tables("flags")
    return run_flag_analysis(flags_df, call.args.output, call.settings.reports.detailed)


def _charts(call: CommandContext) -> Output:
    """Export the data for every chart whose inputs are available."""
    input_dfs = load_available_tables(call.spark, call.paths(*CHART_INPUTS))
    return export_charts(input_dfs, call.args.output, call.settings)


def _check_merchants(call: CommandContext) -> Output | dict:
    """Check one merchant name, or all merchants in a table, against the known companies."""
    args = call.args
    settings = call.settings.merchants
    companies_df = load_companies(call.spark, args.companies)
    if args.name is not None:
        return merchant_review.check_one_merchant(args.name, companies_df, settings)
    if not (args.transactions and args.output):
        raise InputError("give --name, or both --transactions and --output")
    (transactions_df,) = call.tables("transactions")
    return merchant_review.run_merchant_check(
        transactions_df, companies_df, args.output, settings
    )


def _evaluate_holdout(call: CommandContext) -> Output:
    """Train the classifier on earlier transactions and test it on later ones."""
    args = call.args
    settings = call.settings.classifier
    return modelling.run_time_holdout(
        *call.history(), args.output, args.holdout_start, settings
    )


def _cross_validate(call: CommandContext) -> Output:
    """Cross-validate the classifier with folds grouped by account."""
    settings = call.settings.classifier
    return modelling.run_cross_validation(
        *call.history(), call.args.output, settings=settings
    )


def _fit_account_anomaly_models(call: CommandContext) -> Output:
    """Fit one anomaly model per account."""
    (transactions_df,), settings = call.tables("transactions"), call.settings
    return modelling.run_account_anomaly_models(
        transactions_df, call.args.output, settings.anomaly, settings.personal.task_rows
    )


def _train_account_classifiers(call: CommandContext) -> Output:
    """Train one classifier per account."""
    settings = call.settings
    return modelling.run_account_classifiers(
        *call.history(),
        call.args.output,
        settings.classifier,
        settings.personal.task_rows
    )


def _ingest(call: CommandContext) -> dict:
    """Load raw CSV files into a typed table, skipping files already ingested."""
    lines_df = read_lines(call.spark, call.args.files)
    return ingest.load_transaction_files(lines_df, call.args.output).row_counts()


def _audit(call: CommandContext) -> Output:
    """Check raw CSV files for missing columns and malformed lines, without ingesting them."""
    return ingest.run_file_audit(
        read_lines(call.spark, call.args.files), call.args.output
    )


def _ingest_accounts(call: CommandContext) -> dict:
    """Load raw account uploads into a typed table, skipping uploads already ingested."""
    return ingest.load_account_documents(
        *call.tables("uploads"), call.args.output
    ).row_counts()


def _update_accounts(call: CommandContext) -> list[str]:
    """Upsert account uploads into the stored account table."""
    store = AccountStore(call.spark, call.args.output)
    store.start_from(*call.tables("accounts"))
    store.apply(*call.tables("uploads"))
    return store.table.batches()


def _update_flags(call: CommandContext) -> list[str]:
    """Upsert new and corrected transactions into the stored flag table in daily batches."""
    store = FlagStore(
        call.spark, call.args.output, *call.tables("accounts"), call.settings.rules
    )
    store.start_from(*call.tables("transactions"))
    store.apply_by_day(*call.tables("deliveries"))
    return store.table.batches()


def _update_assessment(call: CommandContext) -> list[str]:
    """Upsert results from additional runs into the stored risk assessment."""
    store = AssessmentStore(call.spark, call.args.output, call.settings.risk)
    store.apply_in_batches(*call.tables(*RESULTS))
    return store.table.batches()


BATCH_COMMANDS = {
    "run": Command(
        _run_pipeline,
        ["output"],
        [*_RUN_INPUTS, "steps", "resume", "detailed", "curves"],
    ),
    "rules": Command(_check_rules, ["transactions", "accounts", "output"]),
    "anomaly": Command(
        _score_anomalies, ["transactions", "output"], ["model", "retrain"]
    ),
    "classify": Command(
        _classify, ["transactions", "output"], ["accounts", "model", "score_only"]
    ),
    "score": Command(
        _score_raw_files,
        ["files", "accounts", "anomaly_model", "classifier_model", "output"],
    ),
    "integrate": Command(_integrate, [*RESULTS, "output"]),
    "evaluate": Command(_evaluate, [*RESULTS, "output"], ["assessment", "curves"]),
    "analyze": Command(_analyze_flags, ["flags", "output"], ["detailed"]),
    "charts": Command(_charts, ["output"], CHART_INPUTS),
    "merchants": Command(
        _check_merchants, ["companies"], ["name", "transactions", "output"]
    ),
    "holdout": Command(
        _evaluate_holdout, ["transactions", "output"], ["accounts", "holdout_start"]
    ),
    "cross-validate": Command(
        _cross_validate, ["transactions", "output"], ["accounts"]
    ),
    "account-anomaly": Command(_fit_account_anomaly_models, ["transactions", "output"]),
    "account-classifiers": Command(
        _train_account_classifiers, ["transactions", "output"], ["accounts"]
    ),
    "audit": Command(_audit, ["files", "output"]),
    "ingest": Command(_ingest, ["files", "output"]),
    "ingest-accounts": Command(_ingest_accounts, ["uploads", "output"]),
    "update-accounts": Command(_update_accounts, ["accounts", "uploads", "output"]),
    "update-flags": Command(
        _update_flags, ["transactions", "accounts", "deliveries", "output"]
    ),
    "update-assessment": Command(_update_assessment, [*RESULTS, "output"]),
}
