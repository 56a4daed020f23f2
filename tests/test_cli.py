"""Test the CLI: individual jobs, job chaining via output directories, settings and errors."""

import json
import shutil

import pytest

from tests.comparing import assert_matches_sql
from tillwatch import cli
from tillwatch.errors import InputError
from tillwatch.queries import flags, inputs, rules, streams
from tillwatch.queries.ingestion import MERGED_ACCOUNTS_SQL
from tillwatch.settings import Settings
from tillwatch.sources.tables import load_table


@pytest.fixture
def run(spark, capsys):
    """Return a helper that runs a CLI command, asserts success and parses its JSON output."""

    def run_command(command: str, **options):
        arguments = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        assert cli.main([command, *arguments]) == 0
        return json.loads(capsys.readouterr().out)

    return run_command


def test_downstream_job_reads_upstream_output(spark, run, data_dir, folder):
    transactions, accounts = inputs.paths(data_dir, "transactions", "accounts").values()
    uploads = f"{data_dir}/account_uploads.parquet"
    run("update-accounts", accounts=accounts, uploads=uploads, output=folder)
    output = f"{folder}/flags"
    rules_result = run(
        "rules", transactions=transactions, accounts=f"{folder}/accounts", output=output
    )
    expected_sql = f"SELECT trans_num, rule_flags FROM {rules.rule_flags_sql(accounts=MERGED_ACCOUNTS_SQL)}"
    flags_df = load_table(spark, output).select("trans_num", "rule_flags")
    assert_matches_sql(flags_df, expected_sql, data_dir)

    analysis = run(
        "analyze", flags=f"{rules_result['output']}/csv", output=f"{folder}/analysis"
    )
    assert (
        analysis["report"]["summary"]["total_transactions"]
        == rules_result["report"]["transactions"]
    )


def test_stream_processes_only_new_files(spark, run, data_dir, tmp_path, folder):
    feed = tmp_path / "feed"
    feed.mkdir()
    shutil.copy(inputs.paths(data_dir, "flags")["flags"], feed)
    assert run("watch-flag-counts", feed=feed, output=folder)["batches"] == 1
    rerun_result = run("watch-flag-counts", feed=feed, output=folder)
    assert rerun_result["batches"] == 1
    counts_df = load_table(spark, rerun_result["table"])
    assert_matches_sql(counts_df, streams.STREAM_DAILY_FLAG_COUNTS_SQL, data_dir)


def test_single_merchant_lookup_returns_suggestions(run, tmp_path):
    companies = tmp_path / "companies.txt"
    companies.write_text("Corner Shop\nMill")
    options = {"companies": companies, "name": "Korner Chop"}
    assert list(run("merchants", **options)["suggestions"]) == ["Corner Shop", "Mill"]
    assert (
        run("merchants", **options, set="merchants.min_similarity=80")["reason"]
        == "fuzzy"
    )


def test_listed_query_runs_by_name(spark, run, data_dir, folder):
    descriptions = run("queries")
    assert all(descriptions.values()) and "violation_shares" in descriptions
    run("query", query="violation_shares", data=data_dir, output=folder)
    assert_matches_sql(load_table(spark, folder), flags.VIOLATION_SHARES_SQL, data_dir)


def test_audit_reports_empty_and_rejected_files(run, tmp_path, folder):
    (tmp_path / "timeless.csv").write_text("amt\n5\n")
    (tmp_path / "bare.csv").write_text("trans_date_trans_time\n")
    audit_result = run("audit", files=f"{tmp_path}/*.csv", output=folder)
    assert audit_result["report"] == {"empty": 1, "rejected": 1}


def test_missing_input_exits_with_error(spark, folder, capsys):
    assert (
        cli.main(["analyze", f"--flags={folder}/absent.csv", f"--output={folder}"]) == 1
    )
    assert "input not found" in capsys.readouterr().err


def test_settings_overrides_are_parsed_and_validated():
    settings = Settings().changed(["rules.max_amount=12.5", "anomaly.features=amt,lat"])
    assert (settings.rules.max_amount, settings.anomaly.features) == (
        12.5,
        ("amt", "lat"),
    )
    assert (
        not Settings()
        .changed(["reports.curves=true", "reports.curves=false"])
        .reports.curves
    )
    for override in (
        "rules.colour=red",
        "rules.max_amount=much",
        "reports.curves=2",
        "nonsense",
    ):
        with pytest.raises(InputError, match="not a valid setting"):
            Settings().changed([override])
