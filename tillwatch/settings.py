"""Thresholds, weights and model parameters, with their defaults."""

from collections.abc import Iterable
from dataclasses import dataclass, fields, replace

from tillwatch.errors import InputError


@dataclass(frozen=True)
class RuleSettings:
    """Fraud rule thresholds. A rule fires only when its threshold is strictly exceeded."""

    max_distance_km: float = 500.0
    max_amount: float = 1000.0
    recent_account_days: int = 30
    max_daily_transactions: int = 5


@dataclass(frozen=True)
class AnomalySettings:
    """Parameters of the unsupervised model: PCA and an isolation forest."""

    features: tuple[str, ...] = (
        "amt",
        "lat",
        "long",
        "merch_lat",
        "merch_long",
        "city_pop",
    )
    max_components: int = 10
    trees: int = 100
    rows_per_tree: int = 256
    contamination: float = 0.05
    small_input_rows: int = 50
    seed: int = 42

    def contamination_for(self, row_count: int) -> float:
        """Return the fraction of rows to flag as anomalous, equal to one row for small inputs."""
        return (
            1 / row_count if row_count < self.small_input_rows else self.contamination
        )


@dataclass(frozen=True)
class ClassifierSettings:
    """Parameters of the class-weighted random forest."""

    trees: int = 100
    max_depth: int = 10
    fraud_above: float = 0.5
    seed: int = 42


@dataclass(frozen=True)
class AccountModelSettings:
    """Per-account training runs in one task up to `task_rows` rows and is distributed above that.

    Raise it if many accounts are slightly larger: distributed training has a fixed per-account cost.
    """

    task_rows: int = 25_000


@dataclass(frozen=True)
class RiskSettings:
    """Weights of the three signals in the risk score, and the risk level thresholds."""

    rule_weight: float = 0.3
    anomaly_weight: float = 0.3
    classifier_weight: float = 0.4
    medium_from: float = 0.4
    high_from: float = 0.7


@dataclass(frozen=True)
class MerchantSettings:
    """Parameters for detecting suspicious merchant names and fuzzy matching names to companies."""

    suspicious_prefix: str = "fraud_"
    min_similarity: int = 85
    suggestions: int = 3


@dataclass(frozen=True)
class ReportSettings:
    """Toggles for expensive report content: detailed flag sections and precision-recall curves."""

    detailed: bool = False
    curves: bool = False


@dataclass(frozen=True)
class Settings:
    """All settings for a run."""

    rules: RuleSettings = RuleSettings()
    anomaly: AnomalySettings = AnomalySettings()
    classifier: ClassifierSettings = ClassifierSettings()
    personal: AccountModelSettings = AccountModelSettings()
    risk: RiskSettings = RiskSettings()
    merchants: MerchantSettings = MerchantSettings()
    reports: ReportSettings = ReportSettings()

    def changed(self, overrides: Iterable[str]) -> "Settings":
        """Return a copy with overrides like `rules.max_amount=2000`; lists are comma-separated."""
        settings = self
        for override in overrides:
            key, _, raw_value = override.partition("=")
            group_name, _, name = key.partition(".")
            try:
                group = vars(settings)[group_name]
                value = _parse_setting(
                    raw_value, {field.name: field.type for field in fields(group)}[name]
                )
            except (KeyError, ValueError):
                raise InputError(f"not a valid setting: {override}") from None
            settings = replace(
                settings, **{group_name: replace(group, **{name: value})}
            )
        return settings


def _parse_setting(text: str, field_type: type) -> object:
    if field_type is bool:
        return {"true": True, "false": False}[text]
    return (
        field_type(text) if field_type in (int, float, str) else tuple(text.split(","))
    )
