"""Business constants of the ledger jobs and the parameters of one run."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class LedgerConfig:
    """Thresholds and labels shared by cleaning, features, segments and reports."""

    # Day 0 of the integer `step` axis.
    epoch: dt.date = dt.date(2020, 1, 1)

    # Transaction types that take money out of the sender, and the one that adds to it.
    debit_types: tuple[str, ...] = ("PAYMENT", "TRANSFER", "CASH_OUT", "DEBIT")
    credit_type: str = "CASH_IN"
    # Types whose receiver balance must reconcile with the amount.
    receiver_checked_types: tuple[str, ...] = ("TRANSFER", "CASH_IN")
    # Largest allowed gap between a reported balance and the one the amount implies.
    balance_tolerance: float = 1e-6

    # Column length limits of the staging table.
    type_max_length: int = 20
    name_max_length: int = 64

    # High-value threshold: first amount of tile `hv_tile` of `hv_tiles` equal tiles.
    hv_tiles: int = 100
    hv_tile: int = 95
    # Interpolated-quantile variant of the threshold.
    hv_quantile: float = 0.95

    # Velocity windows in days, inclusive of both ends.
    short_window_days: int = 7
    long_window_days: int = 30

    # RFM quintiles.
    score_tiles: int = 5

    # Segment rules, first match wins.
    high_risk_fraud_rate: str = "0.20"
    dormant_recency_days: int = 90
    premier_min_score: int = 4
    premier_max_fraud_rate: str = "0.02"
    merchant_heavy_exposure: str = "0.70"
    merchant_heavy_frequency: int = 10
    surging_velocity: str = "0.60"
    surging_high_value: str = "0.20"
    loyal_min_total: int = 12
    growth_total: tuple[int, int] = (9, 11)
    mass_total: tuple[int, int] = (6, 8)

    # Risk band rules.
    band_high_fraud: str = "0.20"
    band_high_value: str = "0.50"
    band_medium_fraud: str = "0.05"
    band_medium_value: str = "0.20"

    # Composite risk score weights: fraud, high value, velocity, merchant exposure.
    risk_weights: tuple[str, str, str, str] = ("0.50", "0.20", "0.20", "0.10")

    # Pareto cut and top-share fraction.
    pareto_share: str = "0.80"
    top_fraction: float = 0.20

    # Histograms of the exploration reports.
    histogram_bins: int = 60
    histogram_cap: float = 0.99

    # Scatter sample.
    sample_size: int = 200_000
    sample_seed: int = 42

    # Party prefixes: customers start with C, merchants with M.
    customer_prefix: str = "C"
    merchant_prefix: str = "M"


@dataclass(frozen=True)
class RunContext:
    """Parameters that identify one load: when it ran and where the data came from."""

    run_ts: dt.datetime = dt.datetime(2024, 1, 1, 0, 0, 0)
    source_system: str = "PAYSIM"
    config: LedgerConfig = field(default_factory=LedgerConfig)

    def fingerprint(self) -> str:
        """Text that changes whenever a parameter that shapes the output changes."""
        return f"{self.run_ts.isoformat()}|{self.source_system}|{self.config!r}"
