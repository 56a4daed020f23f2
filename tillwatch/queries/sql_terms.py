"""DuckDB SQL fragments shared by multiple queries."""

_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]+"


def finite(value: str) -> str:
    """Cast the value to a double, returning null if it is NaN or infinite."""
    return f"(CASE WHEN isfinite(({value})::DOUBLE) THEN ({value})::DOUBLE END)"


def trim_whitespace(text: str) -> str:
    """Strip leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')"


def normalize_name(name: str) -> str:
    """Trim and lowercase a name."""
    return f"lower({trim_whitespace(name)})"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide two expressions, returning 0 if either is null or the denominator is zero."""
    return f"coalesce(({numerator})::DOUBLE / nullif({denominator}, 0), 0)"


def _try_cast_if_matches(text: str, pattern: str, data_type: str) -> str:
    return f"""(CASE WHEN regexp_full_match({text}, '{pattern}') AND {text} NOT LIKE '0000%'
        THEN try_cast({text} AS {data_type}) END)"""


def parse_purchase_time(text: str = "trans_date_trans_time") -> str:
    """Parse a purchase timestamp, returning null if it is invalid."""
    return _try_cast_if_matches(text, f"{_DATE_PATTERN} {_TIME_PATTERN}", "TIMESTAMP")


def parse_creation_time(text: str = "account_creation_date") -> str:
    """Parse an account creation date as a timestamp, returning null if it is invalid."""
    return _try_cast_if_matches(
        text, f"{_DATE_PATTERN}(T{_TIME_PATTERN}([.][0-9]{{1,6}})?)?", "TIMESTAMP"
    )


def parse_date(text: str) -> str:
    """Parse a date, returning null if it is invalid."""
    return _try_cast_if_matches(text, _DATE_PATTERN, "DATE")


def is_valid_location(lat: str, long: str) -> str:
    """Check that the latitude is within [-90, 90] and the longitude is finite."""
    return f"coalesce(abs({lat}) <= 90 AND isfinite({long}), false)"


def with_distance(source: str, output_col: str, lat: str, long: str) -> str:
    """Add `output_col` to `source`: the distance in km from the given point to the merchant."""
    flattening = "(1 / 298.257223563e0)"
    return f"""(
WITH reduced AS (
    SELECT *, atan((1 - {flattening}) * tan(radians({finite(lat)}))) AS b1,
        atan((1 - {flattening}) * tan(radians({finite("merch_lat")}))) AS b2,
        sin((radians({finite("merch_long")} % 360) - radians({finite(long)} % 360)) / 2) ** 2 AS hl
    FROM {source}
), halves AS (
    SELECT *, sin((b2 + b1) / 2) ** 2 AS hp, sin((b2 - b1) / 2) ** 2 AS hq,
        hq * (1 - hl) + (1 - hp) * hl AS near, (1 - hq) * (1 - hl) AS east,
        hp * hl + 1e-300 AS north, east + north AS far
    FROM reduced
), angles AS (
    SELECT *, 2 * atan2(sqrt(near), sqrt(far)) AS angle, pi() * {flattening} * (1 - hq) AS reach,
        sqrt(4 * north + greatest(2 * sqrt(east) - reach, 0) ** 2) AS guess,
        2 * sqrt(north + east * (guess / (reach + guess)) ** 2) AS root
    FROM halves
)
SELECT * EXCLUDE (b1, b2, hl, hp, hq, near, east, north, far, angle, reach, guess, root),
    CASE WHEN {is_valid_location(lat, long)} AND {is_valid_location("merch_lat", "merch_long")}
    THEN 6378.137e0 * (angle
        - {flattening} / 2 * ((angle - sin(angle)) * (hp + 1e-300) * (1 - hq) / far
                              + (angle + sin(angle)) * (1 - hp) * hq / (near + 1e-300))
        - if(far < 0.04, (reach + root) / 2 + 2 * east / (reach + root) + 2 * north / root
                         - 2 * sqrt(far) - reach * north / far / 2, 0))
    END AS {output_col}
FROM angles)"""


def bin_index(value: str, num_bins: str = "30", window: str = "()") -> str:
    """Assign the value to an equal-width bin between the window's minimum and maximum."""
    low = f"min({value}) OVER {window}"
    high = f"max({value}) OVER {window}"
    return f"""(CASE WHEN {low} = {high} THEN 0
        ELSE least({num_bins} - 1, floor(({value} - {low}) / (({high} - {low}) / {num_bins}))) END)::INT"""


def histograms(values_sql: str) -> str:
    """Compute a histogram per series from a query with `series`, `bins` and `value` columns."""
    return f"""
WITH binned AS (
    SELECT *, {bin_index("value", "bins", "(PARTITION BY series)")} AS bin
    FROM ({values_sql}) WHERE value IS NOT NULL
), edges AS (
    SELECT series, min(value) AS low, (max(value) - min(value)) / bins AS width,
        unnest(range(if(min(value) = max(value), 1, bins)))::INT AS bin
    FROM binned GROUP BY series, bins
)
SELECT series, bin, low + bin * width AS bin_start, low + (bin + 1) * width AS bin_end,
    count(value) AS row_count
FROM edges LEFT JOIN binned USING (series, bin) GROUP BY series, bin, low, width"""


def confusion_counts(alert_condition: str) -> str:
    """Aggregate labelled rows into confusion matrix counts: tn, fp, fn and tp."""
    return f"""count(*) FILTER (is_fraud = 0 AND ({alert_condition}) IS NOT TRUE) AS tn,
    count(*) FILTER (is_fraud = 0 AND {alert_condition}) AS fp,
    count(*) FILTER (is_fraud = 1 AND ({alert_condition}) IS NOT TRUE) AS fn,
    count(*) FILTER (is_fraud = 1 AND {alert_condition}) AS tp"""


def with_risk(source: str) -> str:
    """Add anomaly_signal, risk_score and risk_level, filling null or non-finite scores with 0."""
    return f"""(
SELECT *, greatest(0, least(1, -anomaly_score / 0.1e0)) AS anomaly_signal,
    greatest(0, least(1, 0.3e0 * coalesce(rule_triggered, 0) + 0.3e0 * anomaly_signal
                         + 0.4e0 * fraud_probability)) AS risk_score,
    {RISK_LEVEL} AS risk_level
FROM (SELECT * REPLACE (coalesce({finite("anomaly_score")}, 0) AS anomaly_score,
                        coalesce({finite("fraud_probability")}, 0) AS fraud_probability)
      FROM {source}))"""


def _join_results(join_type: str) -> str:
    return f"""(
SELECT past_flags.*, coalesce(anomaly, 0) AS anomaly, anomaly_score,
    coalesce(predicted_fraud, 0) AS predicted_fraud, fraud_probability
FROM past_flags
{join_type} JOIN past_anomaly_scores USING (trans_num)
{join_type} JOIN past_classifier_scores USING (trans_num))"""


AMOUNT = finite("amt")
IS_FLAGGED = "coalesce(rule_flags, '') <> ''"
RAW_VIOLATIONS = "regexp_extract_all(rule_flags, 'RULE_VIOLATION:([^(;]+)', 1)"
VIOLATIONS = f"[{trim_whitespace('name')} FOR name IN {RAW_VIOLATIONS}]"
RISK_LEVEL = """CASE WHEN risk_score >= 0.7e0 THEN 'High' WHEN risk_score >= 0.4e0 THEN 'Medium'
    ELSE 'Low' END"""
PRECISION_RECALL = f"{safe_divide('tp', 'tp + fp')} AS precision, {safe_divide('tp', 'tp + fn')} AS recall"
F1_SCORE = f"{safe_divide('2 * tp', '2 * tp + fp + fn')} AS f1_score"
TRAILING_DAY_COUNT = """CASE WHEN account_id IS NOT NULL AND trans_ts IS NOT NULL
    THEN 1 + count(*) OVER (PARTITION BY account_id ORDER BY trans_ts
        RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 SECOND PRECEDING) END"""

PURCHASES = f"(SELECT *, {parse_purchase_time()} AS trans_ts FROM card_transactions)"
TIMESTAMPED_PURCHASES = (
    f"(SELECT * FROM {PURCHASES} WHERE account_id IS NOT NULL AND trans_ts IS NOT NULL)"
)
RISK_ASSESSMENTS = with_risk(_join_results("LEFT"))
LABELLED_RESULTS = (
    f"(SELECT * FROM {with_risk(_join_results('INNER'))} WHERE is_fraud IN (0, 1))"
)
