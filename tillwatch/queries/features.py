"""Queries that prepare and inspect the model features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.models.features import encode_categories, feature_table, known_categories
from tillwatch.models.projection import imputed_features, impute
from tillwatch.operators.calibration import measure_drift
from tillwatch.operators.core.frames import create_local_dataframe
from tillwatch.plans.modelling import fit_imputation, fit_projection
from tillwatch.queries import inputs
from tillwatch.queries import sql_terms as sql
from tillwatch.queries.rules import WITH_HOME_LOCATION_SQL
from tillwatch.session import new_work_dir
from tillwatch.settings import AnomalySettings

_FEATURES = AnomalySettings().features


def _impute_sql(*column_names: str) -> str:
    return ", ".join(
        f"coalesce({sql.finite(name)}, median({sql.finite(name)}) OVER ()) AS {name}"
        for name in column_names
    )


def median_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in the anomaly features with exact column medians."""
    transactions = inputs.transactions(spark, data_dir)
    medians = fit_imputation(transactions, new_work_dir(spark, "imputation"))
    return impute(transactions, medians).select("trans_num", *medians, "filled_count")


MEDIAN_IMPUTATION_SQL = f"""
SELECT trans_num, {_impute_sql(*_FEATURES)},
    {" + ".join(f"({sql.finite(name)} IS NULL)::INT" for name in _FEATURES)} AS filled_count
FROM card_transactions"""


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the anomaly features to zero mean and unit variance."""
    transactions = inputs.transactions(spark, data_dir)
    medians, projection = fit_projection(
        transactions, new_work_dir(spark, "projection")
    )
    scaled_features = projection.standardized(list(imputed_features(medians).values()))
    columns = [
        column.alias(f"z_{name}")
        for name, column in zip(medians, scaled_features, strict=True)
    ]
    return transactions.select("trans_num", *columns)


_SCALED = ", ".join(
    f"""if(min({name}) OVER () = max({name}) OVER (), 0,
        ({name} - avg({name}) OVER ()) / stddev_pop({name}) OVER ()) AS z_{name}"""
    for name in _FEATURES
)
STANDARDIZED_FEATURES_SQL = (
    f"SELECT trans_num, {_SCALED} FROM ({MEDIAN_IMPUTATION_SQL})"
)


def principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PCA loadings and explained variance ratios for the anomaly features."""
    work_dir = new_work_dir(spark, "projection")
    medians, projection = fit_projection(inputs.transactions(spark, data_dir), work_dir)
    loadings = [
        (index + 1, feature, loading, projection.variance_ratios[index])
        for index, component in enumerate(projection.components)
        for feature, loading in zip(medians, component, strict=True)
    ]
    schema = (
        "component int, feature string, loading double, explained_variance_ratio double"
    )
    return create_local_dataframe(spark, loadings, schema)


def principal_component_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each transaction onto the principal components of the anomaly features."""
    transactions = inputs.transactions(spark, data_dir)
    medians, projection = fit_projection(
        transactions, new_work_dir(spark, "projection")
    )
    scores = projection.rotated(
        projection.standardized(list(imputed_features(medians).values()))
    )
    # PCA yields fewer components when there are fewer rows than features, so pad with zeros.
    scores += [F.lit(0.0)] * (len(medians) - len(scores))
    columns = [score.alias(f"pc{index}") for index, score in enumerate(scores, start=1)]
    return transactions.select("trans_num", *columns)


def classifier_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the classifier's numeric feature table."""
    return feature_table(*inputs.history(spark, data_dir))


_RAW_FEATURES = f"""(
SELECT *, {sql.AMOUNT} AS amount, hour(trans_ts) AS hour, isodow(trans_ts) - 1 AS day_of_week,
    km AS distance_from_home, CASE WHEN amount > -1 THEN ln(1 + amount) END AS log_amount
FROM {sql.with_distance(WITH_HOME_LOCATION_SQL, "km", "home_lat", "home_long")})"""

CLASSIFIER_FEATURES_SQL = f"""
SELECT trans_num,
    {_impute_sql("amt", "lat", "long", "city_pop", "merch_lat", "merch_long")},
    {_impute_sql("hour", "day_of_week")},
    if(day_of_week >= 5, 1, 0) AS is_weekend, if(hour < 6 OR hour >= 22, 1, 0) AS is_night,
    {_impute_sql("distance_from_home")}, if(km < 10, 1, 0) AS dist_bin_close,
    if(km >= 10 AND km < 100, 1, 0) AS dist_bin_medium, if(km >= 100, 1, 0) AS dist_bin_far,
    {_impute_sql("log_amount")}, if(amount < 10, 1, 0) AS amount_bin_small,
    if(amount >= 10 AND amount < 100, 1, 0) AS amount_bin_medium,
    if(amount >= 100 AND amount < 1000, 1, 0) AS amount_bin_large,
    if(amount >= 1000, 1, 0) AS amount_bin_xlarge,
    if(merchant ILIKE '%fraud%', 1, 0) AS suspicious_merchant
FROM {_RAW_FEATURES}"""


def category_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the category of each new transaction using the categories seen in training."""
    categories = known_categories(inputs.transactions(spark, data_dir))
    encoded = encode_categories(inputs.deliveries(spark, data_dir), categories)
    return encoded.select("trans_num", "received_at", "feature_name", "indicators")


CATEGORY_ONE_HOT_SQL = """
SELECT trans_num, received_at,
    if(list_contains(known, category), 'cat_' || category, NULL) AS feature_name,
    [if(name = category, 1, 0) FOR name IN known] AS indicators
FROM (SELECT *, (SELECT coalesce(list(DISTINCT seen.category ORDER BY seen.category), [])
                 FROM card_transactions AS seen WHERE seen.category IS NOT NULL) AS known
      FROM new_transactions)"""


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each feature between the training data and the new transactions."""
    return measure_drift(
        inputs.transactions(spark, data_dir), inputs.deliveries(spark, data_dir)
    )


_FEATURE_VALUES = f"""unnest({list(_FEATURES)}) AS feature,
    unnest([{", ".join(map(sql.finite, _FEATURES))}]) AS value"""

FEATURE_DRIFT_SQL = f"""
WITH sides AS (
    SELECT *, if(is_new, NULL, value) AS earlier, if(is_new, value, NULL) AS later FROM (
        SELECT false AS is_new, {_FEATURE_VALUES} FROM card_transactions
        UNION ALL SELECT true, {_FEATURE_VALUES} FROM new_transactions)
    WHERE value IS NOT NULL
), shares AS (
    SELECT *, count(earlier) OVER up_to / nullif(count(earlier) OVER whole, 0)
        - count(later) OVER up_to / nullif(count(later) OVER whole, 0) AS gap
    FROM sides
    WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY value)
)
SELECT feature, count(earlier) AS history_rows, count(later) AS new_rows,
    median(earlier) AS history_median, median(later) AS new_median, max(abs(gap)) AS max_share_gap
FROM unnest({list(_FEATURES)}) AS features(feature)
LEFT JOIN shares USING (feature) GROUP BY feature"""
