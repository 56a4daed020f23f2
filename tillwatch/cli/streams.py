"""CLI commands for the streaming jobs. Each drains its input and exits unless `--every` is set."""

from collections.abc import Callable, Iterable
from functools import wraps

from pyspark.sql import DataFrame

from tillwatch.cli.call import CommandContext, Command
from tillwatch.plans.detection import saved_anomaly_model, saved_classifier
from tillwatch.sources.company_list import load_companies
from tillwatch.sources.schemas import DELIVERY_SCHEMA, RESULT_SCHEMA, TRANSACTION_SCHEMA
from tillwatch.streaming import alerts, monitors
from tillwatch.streaming.adaptive import adaptive_scores
from tillwatch.streaming.bursts import quick_bursts
from tillwatch.streaming.feeds import read_file_stream
from tillwatch.streaming.job import StreamJob
from tillwatch.streaming.velocity import velocity_alerts

_TRANSACTION_COLUMNS = (*TRANSACTION_SCHEMA, *DELIVERY_SCHEMA)
_RESULT_COLUMNS = (*_TRANSACTION_COLUMNS, *RESULT_SCHEMA)


def _read_feed(
    call: CommandContext, columns: Iterable[str] = _TRANSACTION_COLUMNS, path: str = ""
) -> DataFrame:
    return read_file_stream(
        call.spark, path or call.args.feed, columns, call.args.files_per_batch
    )


def _watch_transactions(call: CommandContext) -> StreamJob:
    """Keep the latest version of each incoming transaction."""
    return monitors.latest_transactions(_read_feed(call), call.args.output)


def _watch_rules(call: CommandContext) -> StreamJob:
    """Alert on violations of the account-date, location and amount rules."""
    (accounts,) = call.tables("accounts")
    return alerts.rule_alerts(
        _read_feed(call), accounts, call.args.output, call.settings.rules
    )


def _watch_velocity(call: CommandContext) -> StreamJob:
    """Alert on new accounts with many transactions in 24 hours."""
    (accounts,) = call.tables("accounts")
    return velocity_alerts(
        _read_feed(call), accounts, call.args.output, call.settings.rules
    )


def _watch_bursts(call: CommandContext) -> StreamJob:
    """Group transactions that occur in quick succession into bursts."""
    return quick_bursts(_read_feed(call), call.args.output)


def _watch_merchants(call: CommandContext) -> StreamJob:
    """Maintain a watchlist of merchants absent from the company list and transaction history."""
    reference_dfs = *call.tables("transactions"), load_companies(
        call.spark, call.args.companies
    )
    output = call.args.output
    settings = call.settings.merchants
    return monitors.merchant_watchlist(
        _read_feed(call), *reference_dfs, output, settings
    )


def _scores(call: CommandContext) -> StreamJob:
    """Score incoming transactions with the saved anomaly model and classifier."""
    anomaly_model = saved_anomaly_model(call.spark, call.args.anomaly_model)
    classifier = saved_classifier(call.spark, call.args.classifier_model)
    (accounts,) = call.tables("accounts")
    return alerts.model_scores(
        _read_feed(call), accounts, anomaly_model, classifier, call.args.output
    )


def _watch_habits(call: CommandContext) -> StreamJob:
    """Score incoming transactions against each account's adaptive baseline."""
    return adaptive_scores(
        _read_feed(call), *call.tables("transactions"), call.args.output
    )


def _watch_flag_counts(call: CommandContext) -> StreamJob:
    """Maintain daily counts of flagged and triggered transactions."""
    return monitors.daily_flag_counts(
        _read_feed(call, _RESULT_COLUMNS), call.args.output
    )


def _watch_metrics(call: CommandContext) -> StreamJob:
    """Track the classifier's precision and recall over sliding one-week windows."""
    return monitors.sliding_classifier_metrics(
        _read_feed(call, _RESULT_COLUMNS), call.args.output
    )


def _watch_risk(call: CommandContext) -> StreamJob:
    """Alert on medium- and high-risk transactions once rule flags and both scores have arrived."""
    feeds = [_read_feed(call, _RESULT_COLUMNS, path) for path in call.args.feeds]
    return alerts.risk_alerts(*feeds, call.args.output, call.settings.risk)


def _make_stream_command(
    build_job: Callable[[CommandContext], StreamJob], *required_args: str
) -> Command:
    @wraps(build_job)
    def run_stream(call: CommandContext) -> dict:
        job, interval = build_job(call), call.args.every
        query = (
            job.start(processingTime=interval)
            if interval
            else job.start(availableNow=True)
        )
        query.awaitTermination()
        return {"table": f"{job.folder}/table", "batches": job.finished_batches()}

    return Command(run_stream, [*required_args, "output"], ["every", "files_per_batch"])


STREAM_COMMANDS = {
    "watch-transactions": _make_stream_command(_watch_transactions, "feed"),
    "watch-rules": _make_stream_command(_watch_rules, "feed", "accounts"),
    "watch-velocity": _make_stream_command(_watch_velocity, "feed", "accounts"),
    "watch-bursts": _make_stream_command(_watch_bursts, "feed"),
    "watch-merchants": _make_stream_command(
        _watch_merchants, "feed", "transactions", "companies"
    ),
    "watch-scores": _make_stream_command(
        _scores, "feed", "accounts", "anomaly_model", "classifier_model"
    ),
    "watch-habits": _make_stream_command(_watch_habits, "feed", "transactions"),
    "watch-flag-counts": _make_stream_command(_watch_flag_counts, "feed"),
    "watch-metrics": _make_stream_command(_watch_metrics, "feed"),
    "watch-risk": _make_stream_command(_watch_risk, "feeds"),
}
