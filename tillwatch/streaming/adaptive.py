"""Online anomaly detection that adapts to each account's spending behaviour.

An account's profile is the exponentially weighted mean and variance of two log-scaled features:
amount and distance from home. A transaction's weight halves with every half-life.

Each delivery is scored against all earlier transactions of its account that are known when it is
processed. History is ordered by transaction time and deliveries by `received_at`, so later events
never leak into a late delivery's score. Scores are never revised, and accounts are independent.

A profile consists only of sums, so the profile preceding each row is a running sum that can be
computed in parallel, even for a single account.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.numeric import finite_or_null
from tillwatch.functions.times import DAY, epoch_seconds
from tillwatch.operators.core.frames import named, union_all
from tillwatch.operators.core.joins import join_with_size_check, join_aggregate
from tillwatch.operators.core.ordering import order_within
from tillwatch.operators.geodesy import MERCHANT, ROW_HOME, with_distance
from tillwatch.operators.timeline import select_valid_events
from tillwatch.session import checkpoint_dataframe
from tillwatch.sources.stored_tables import AppendTable, KeyedTable
from tillwatch.streaming.feeds import DELIVERY_KEY, deduplicate_stream
from tillwatch.streaming.job import StreamJob

_MEASURES = ("amount", "distance")
_MOMENT_ORDERS = {"weight": 0, "sum": 1, "squares": 2}
_SUM_COLUMNS = [
    f"{measure}_{moment}" for measure in _MEASURES for moment in _MOMENT_ORDERS
]

# Running sums reset every era (a fixed number of half-lives) to avoid weight overflow. Each era
# includes a lookback into the previous one; older rows have negligible weight at double precision.
_ERA_HALF_LIVES, _FELT_HALF_LIVES = 512, 128


@dataclass(frozen=True)
class AdaptiveSettings:
    """Decay half-life, minimum history weight, prior variance and z-score threshold."""

    half_life_days: float = 30
    least_history: float = 2
    prior_variance: float = 1
    anomalous_deviations: float = 3

    def half_lives(self, seconds: Column) -> Column:
        """Convert a duration from seconds to half-lives."""
        return seconds / (self.half_life_days * DAY)


def adaptive_scores(
    deliveries: DataFrame,
    history: DataFrame,
    folder: str,
    settings: AdaptiveSettings = AdaptiveSettings(),
) -> StreamJob:
    """Build a job that scores each distinct delivery that has an account and a timestamp.

    Profiles are bootstrapped from `history`. `amount_z` and `distance_z` are per-account z-scores,
    null while history is insufficient. `anomaly_score` is in (-1, 1] and is negative if either
    z-score is anomalous. If both z-scores are null, so are `anomaly` and `anomaly_score`.
    """
    spark = deliveries.sparkSession
    observations_table = AppendTable(spark, f"{folder}/observations")
    profiles_table = KeyedTable(spark, f"{folder}/profiles", ["account_id"])
    scores_table = AppendTable(spark, f"{folder}/table")

    def score_and_update_profiles(batch_df: DataFrame, batch: str) -> None:
        if not profiles_table.exists():
            observations_table.append(_history_to_observations(history), "history")
            profiles_table.upsert(
                _aggregate_profiles(observations_table.read(), settings), "history"
            )
        observations_df = checkpoint_dataframe(
            _to_observations(batch_df, "received_at", batch)
        )
        profiles_df = checkpoint_dataframe(
            profiles_table.lookup(observations_df.select("account_id").distinct())
        )
        baseline_df = _build_baseline(
            observations_df,
            profiles_df,
            observations_table.read().where(F.col("batch") != batch),
        )
        scores_table.append(
            _score_batch(union_all([observations_df, baseline_df]), batch, settings),
            batch,
        )
        observations_table.append(observations_df, batch)
        profiles_table.upsert(
            _aggregate_profiles(union_all([observations_df, profiles_df]), settings),
            batch,
        )

    input_df = deliveries.select(
        *DELIVERY_KEY, "account_id", "amt", *ROW_HOME, *MERCHANT
    )
    deduplicated_df = deduplicate_stream(
        input_df.dropna(subset=["account_id", "received_at"]), DELIVERY_KEY
    )
    return StreamJob(
        deduplicated_df,
        folder,
        profiles_table,
        score_and_update_profiles,
        read_result=scores_table.read,
    )


def _history_to_observations(history: DataFrame) -> DataFrame:
    transactions_df = select_valid_events(
        history, "trans_num", "amt", *ROW_HOME, *MERCHANT
    ).distinct()
    aligned_df = transactions_df.withColumn(
        "received_at", F.lit(None).cast("timestamp_ntz")
    )
    return _to_observations(aligned_df, "trans_ts", "history")


def _to_observations(df: DataFrame, time_column: str, batch: str) -> DataFrame:
    """Convert each row to a single-observation profile, with its timestamp as `as_of`."""
    amount = finite_or_null("amt")
    features_df = with_distance(df, "km", ROW_HOME, MERCHANT).withColumns(
        {"amount": F.signum(amount) * F.log1p(F.abs(amount)), "distance": F.log1p("km")}
    )
    sum_columns = {
        f"{measure}_{moment}": F.zeroifnull(F.pow(measure, power))
        for measure in _MEASURES
        for moment, power in _MOMENT_ORDERS.items()
    }
    metadata_columns = {"batch": F.lit(batch), "as_of": epoch_seconds(time_column)}
    return features_df.select(
        "account_id", *DELIVERY_KEY, *named(metadata_columns | sum_columns)
    )


def _build_baseline(
    observations_df: DataFrame, profiles_df: DataFrame, past_observations_df: DataFrame
) -> DataFrame:
    """Return each account's profile, or its past observations if the batch has late data for it.

    Such profiles would leak later events. Past observations are read only for those accounts, if any.
    """
    start_times_df = observations_df.groupBy("account_id").agg(
        F.min("as_of").alias("first")
    )
    late_accounts_df = (
        profiles_df.join(start_times_df, "account_id")
        .where("as_of >= first")
        .select("account_id")
    )
    late_accounts_df = checkpoint_dataframe(late_accounts_df)
    if late_accounts_df.isEmpty():
        return profiles_df
    replayed_df = join_with_size_check(
        past_observations_df, late_accounts_df, ["account_id"], "left_semi"
    )
    return checkpoint_dataframe(
        union_all(
            [profiles_df.join(late_accounts_df, "account_id", "left_anti"), replayed_df]
        )
    )


def _apply_decay(df: DataFrame, half_lives: Column) -> DataFrame:
    """Scale the sums by `factor = 2 ** half_lives`, given each row's offset from a reference time."""
    scaled_columns = {name: F.col(name) * F.col("factor") for name in _SUM_COLUMNS}
    return df.withColumn("factor", F.pow(2.0, half_lives)).withColumns(scaled_columns)


def _aggregate_profiles(df: DataFrame, settings: AdaptiveSettings) -> DataFrame:
    """Aggregate rows into one profile per account, decayed to that account's latest timestamp."""
    latest_df = df.groupBy("account_id").agg(F.max("as_of").alias("latest"))
    age = settings.half_lives(F.col("latest") - F.col("as_of"))
    decayed_df = _apply_decay(join_aggregate(df, latest_df, ["account_id"]), -age)
    aggregations = {"as_of": F.max("as_of")} | {
        name: F.sum(name) for name in _SUM_COLUMNS
    }
    return decayed_df.groupBy("account_id").agg(*named(aggregations))


def _z_score(measure: str, settings: AdaptiveSettings) -> Column:
    """Compute a row's z-score against the preceding rows, with weights decayed to its timestamp."""
    current, preceding = {}, {}
    for moment in _MOMENT_ORDERS:
        name = f"{measure}_{moment}"
        current[moment] = F.col(name)
        preceding[moment] = (F.col(f"running_{name}") - current[moment]) / F.col(
            "factor"
        )
    mean = preceding["sum"] / preceding["weight"]
    sum_squared_deviations = preceding["squares"] - mean * preceding["sum"]
    variance = (sum_squared_deviations + settings.prior_variance) / preceding["weight"]
    value = F.try_divide(current["sum"], current["weight"])
    return F.when(
        preceding["weight"] >= settings.least_history, (value - mean) / F.sqrt(variance)
    )


def _score_batch(df: DataFrame, batch: str, settings: AdaptiveSettings) -> DataFrame:
    """Score each delivery in the batch against its account's preceding rows."""
    scaled_time = settings.half_lives(F.col("as_of"))
    current_era, last_era = (
        F.floor((scaled_time + offset) / _ERA_HALF_LIVES)
        for offset in (0, _FELT_HALF_LIVES)
    )
    exploded_df = df.withColumn("era", F.explode(F.sequence(current_era, last_era)))
    weighted_df = _apply_decay(
        exploded_df, scaled_time - F.col("era") * _ERA_HALF_LIVES
    )
    ordered = order_within(
        weighted_df, ["account_id", "era"], ["as_of", "received_at", "trans_num"]
    )
    running_sums_df = ordered.with_sums(
        {f"running_{name}": name for name in _SUM_COLUMNS}
    ).rows()
    z_scores = {f"{measure}_z": _z_score(measure, settings) for measure in _MEASURES}
    max_abs_z = F.greatest(*map(F.abs, z_scores))
    threshold = settings.anomalous_deviations
    return (
        running_sums_df.where((F.col("batch") == batch) & (F.col("era") == current_era))
        .select("trans_num", "account_id", "received_at", *named(z_scores))
        .withColumn("anomaly", (max_abs_z > threshold).cast("int"))
        .withColumn("anomaly_score", (threshold - max_abs_z) / (threshold + max_abs_z))
    )
