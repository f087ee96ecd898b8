"""Column roles of an application table and the shipped settings of the workload."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Roles:
    """Target, date and key columns. They are never features and never dropped."""

    target: str = "target"
    date: str = "the_date"
    key: str = "abs_customer"

    def names(self) -> tuple[str, str, str]:
        return (self.target, self.date, self.key)


ROLES = Roles()


@dataclass(frozen=True)
class Settings:
    """Settings that change results, with the values the workload ships with."""

    seed: int = 42
    max_date: str = "2024-07-31"
    min_disbursement: float = 500.0
    min_age: float = 18.0
    test_share: float = 0.2
    validation_share: float = 0.1
    stratify: bool = True
    max_missing_share: float = 0.95
    max_dominant_share: float = 0.99
    encoding: str = "frequency"
    frequency_cutoff: float = 0.995
    scaling: str = "standard"
    selection: bool = True
    selection_method: str = "importance"
    top_k: int = 100
    max_rounds: int = 1000
    learning_rate: float = 0.1
    max_depth: int = 6
    patience: int = 100
    search_patience: int = 50
    cv_folds: int = 5
    cv_enabled: bool = False
    search_enabled: bool = False
    search_trials: int = 100
    default_threshold: float = 0.5
    experiment: str = "credit_default"
    # Columns that identify a row or carry free text; never model inputs.
    non_features: tuple[str, ...] = field(default=("app_id", "abs_customer", "the_date", "received_at", "comment"))


SETTINGS = Settings()

# Categorical and numeric applicant columns of the application table.
CATEGORICAL_COLUMNS = ("home_ownership", "purpose", "education", "marital_status", "branch_code")
NUMERIC_COLUMNS = ("age", "disbursement", "income", "credit_score", "employment_length")
