"""Queries on the stored rule flags of past runs."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import flag_analysis, violations
from tillwatch.plans.flag_report import DETAILS, run_flag_analysis
from tillwatch.queries import inputs
from tillwatch.queries import sql_terms as sql
from tillwatch.session import new_work_dir

_FLAG_ROWS = f"""(
SELECT *, {sql.IS_FLAGGED} AS is_flagged, {sql.parse_purchase_time()} AS trans_ts, {sql.AMOUNT} AS amount,
    {sql.VIOLATIONS} AS violations
FROM past_flags)"""
_GAPS = f"""(
SELECT account_id, date_diff('second',
    lag(trans_ts) OVER (PARTITION BY account_id ORDER BY trans_ts), trans_ts) / 60 AS gap
FROM {_FLAG_ROWS} WHERE account_id IS NOT NULL AND trans_ts IS NOT NULL)"""


def violation_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stored flag strings into one row per rule violation."""
    flags = inputs.flags(spark, data_dir)
    violations_df = violations.extract_violations(
        flags, "run_id", "row_no", "trans_num"
    )
    return violations_df.select(
        "run_id", "row_no", "seq", "trans_num", "violation", "rule_type"
    )


VIOLATION_EXTRACTION_SQL = f"""
SELECT run_id, row_no, seq::INT AS seq, trans_num, {sql.trim_whitespace("text")} AS violation,
    nullif(regexp_extract(text, '^[A-Z_]+'), '') AS rule_type
FROM (SELECT *, unnest(found) AS text, generate_subscripts(found, 1) AS seq
      FROM (SELECT *, {sql.RAW_VIOLATIONS} AS found FROM past_flags))"""


def violation_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the rules by violation count, with each rule's percentage of all violations."""
    return violations.rank_violations(inputs.flags(spark, data_dir))


VIOLATION_SHARES_SQL = f"""
SELECT violation, count(*) AS occurrences, 100 * count(*) / sum(count(*)) OVER () AS share_pct,
    (row_number() OVER (ORDER BY count(*) DESC, violation))::INT AS place
FROM ({VIOLATION_EXTRACTION_SQL}) GROUP BY violation"""


def violation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the co-occurrences of each pair of rule violations."""
    return violations.count_pairs(
        violations.count_combinations(inputs.flags(spark, data_dir))
    )


VIOLATION_PAIRS_SQL = f"""
WITH found AS ({VIOLATION_EXTRACTION_SQL})
SELECT least(one.violation, other.violation) AS "first",
    greatest(one.violation, other.violation) AS "second", count(*) AS pairs
FROM found AS one JOIN found AS other USING (run_id, row_no) WHERE one.seq < other.seq
GROUP BY 1, 2"""


def rule_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rule's total and exclusive hit counts, precision and recall."""
    return violations.measure_rules(inputs.flags(spark, data_dir))


RULE_EFFECTIVENESS_SQL = f"""
SELECT violation, count(*) AS hits, count(*) FILTER (is_fraud = 1) AS fraud_hits,
    count(*) FILTER (alone) AS sole_hits,
    count(*) FILTER (alone AND is_fraud = 1) AS sole_fraud_hits,
    fraud_hits / hits AS precision, {sql.safe_divide("fraud_hits", "max(all_fraud)")} AS recall
FROM (SELECT is_fraud, sum(is_fraud) OVER () AS all_fraud,
          len(list_distinct(violations)) = 1 AS alone,
          unnest(list_distinct(violations)) AS violation
      FROM {_FLAG_ROWS} WHERE is_fraud IN (0, 1))
GROUP BY violation"""


def flag_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the flags by violation, day, amount and merchant, and write the report."""
    work_dir = new_work_dir(spark, "flag-report")
    return run_flag_analysis(inputs.flags(spark, data_dir), work_dir).table()


FLAG_ANALYSIS_REPORT_SQL = f"""
WITH checked AS {_FLAG_ROWS}, found AS (SELECT unnest(violations) AS violation FROM checked)
SELECT 'summary' AS section,
    unnest(['total_transactions', 'flagged_transactions', 'percentage_flagged',
            'days_with_transactions', 'unique_merchants']) AS item,
    unnest([count(*), count(*) FILTER (is_flagged),
            {sql.safe_divide("100 * count(*) FILTER (is_flagged)", "count(*)")},
            count(DISTINCT trans_ts::DATE), count(DISTINCT merchant)]) AS value
FROM checked
UNION ALL SELECT 'summary', unnest(['total_violations', 'unique_violation_types']),
    unnest([count(*), count(DISTINCT violation)]) FROM found
UNION ALL SELECT 'violation_counts', violation, count(*) FROM found GROUP BY 2
UNION ALL SELECT 'daily_flag_counts', trans_ts::DATE::VARCHAR, count(*) FILTER (is_flagged)
    FROM checked WHERE trans_ts IS NOT NULL GROUP BY 2
UNION ALL SELECT if(is_flagged, 'flagged_amount', 'unflagged_amount'),
    unnest(['mean', 'median', 'min', 'max']),
    coalesce(unnest([avg(amount), median(amount), min(amount), max(amount)]), 0)
    FROM (SELECT unnest([true, false]) AS is_flagged) LEFT JOIN checked USING (is_flagged)
    GROUP BY is_flagged
UNION ALL (SELECT 'top_flagged_merchants', merchant, count(*) FILTER (is_flagged)
    FROM checked WHERE merchant IS NOT NULL GROUP BY 2 ORDER BY 3 DESC, 2 LIMIT 5)"""


def flag_analysis_detailed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flag report's detail sections: labels, rule co-occurrence and velocity."""
    work_dir = new_work_dir(spark, "flag-report")
    return run_flag_analysis(
        inputs.flags(spark, data_dir), work_dir, detailed=True
    ).table(DETAILS)


FLAG_ANALYSIS_DETAILED_SQL = f"""
WITH together AS ({VIOLATION_PAIRS_SQL}), gaps AS {_GAPS}
SELECT 'summary' AS section, 'fraud_transactions' AS item,
    (count(*) FILTER (is_fraud = 1))::DOUBLE AS value FROM past_flags
UNION ALL SELECT 'summary', 'rule_pairs', count(*) FROM together
UNION ALL SELECT 'fraud_flag_match', is_fraud::VARCHAR, count(*) FILTER ({sql.IS_FLAGGED})
    FROM past_flags WHERE is_fraud IS NOT NULL GROUP BY 2
UNION ALL (SELECT 'top_pairs', "first" || ' & ' || "second", pairs FROM together
    ORDER BY 3 DESC, 2 LIMIT 5)
UNION ALL SELECT 'velocity',
    unnest(['mean_time_between_trans_mins', 'median_time_between_trans_mins',
            'transactions_under_5_mins_apart', 'transactions_under_60_mins_apart']),
    unnest([avg(gap), median(gap), count(*) FILTER (gap < 5), count(*) FILTER (gap < 60)])
    FROM gaps
UNION ALL SELECT 'velocity', 'quick_succession_percentage',
    100 * count(*) / (SELECT count(*) FROM past_flags)
    FROM gaps WHERE gap < 5 HAVING count(*) > 0"""


def account_flag_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the flag report's summary metrics for each account."""
    return flag_analysis.account_reports(inputs.flags(spark, data_dir))


ACCOUNT_FLAG_REPORTS_SQL = f"""
WITH checked AS (FROM {_FLAG_ROWS} WHERE account_id IS NOT NULL), favourites AS (
    SELECT account_id, merchant AS top_flagged_merchant FROM checked WHERE merchant IS NOT NULL
    GROUP BY account_id, merchant
    QUALIFY row_number()
        OVER (PARTITION BY account_id ORDER BY count(*) FILTER (is_flagged) DESC, merchant) = 1
), waits AS (
    SELECT account_id, median(gap) AS median_gap_minutes, count(*) FILTER (gap < 5) AS quick
    FROM {_GAPS} GROUP BY account_id
)
SELECT account_id, count(*) AS transactions, count(*) FILTER (is_flagged) AS flagged,
    100 * flagged / transactions AS flagged_pct, count(DISTINCT trans_ts::DATE) AS active_days,
    count(DISTINCT merchant) AS merchants, top_flagged_merchant,
    coalesce(median(amount) FILTER (is_flagged), 0) AS median_flagged_amt,
    median_gap_minutes, coalesce(quick, 0) AS quick_gaps
FROM checked LEFT JOIN favourites USING (account_id) LEFT JOIN waits USING (account_id)
GROUP BY account_id, top_flagged_merchant, median_gap_minutes, quick"""
