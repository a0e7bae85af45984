"""Ordered business rules as CASE expressions: validation, party types, segments, bands."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerworks.config import LedgerConfig
from ledgerworks.schema import BALANCE_COLUMNS, LEDGER_COLUMNS

Rule = tuple[str, Column]


def first_match(rules: Sequence[Rule], default: Column | None = None) -> Column:
    """Label of the first rule whose condition holds; a NULL condition does not hold."""
    expr = None
    for label, condition in rules:
        expr = F.when(condition, F.lit(label)) if expr is None else expr.when(condition, F.lit(label))
    if expr is None:
        return default if default is not None else F.lit(None).cast("string")
    return expr.otherwise(default) if default is not None else expr


def _dec(text: str) -> Column:
    return F.lit(Decimal(text))


# --- validation -----------------------------------------------------------------------------

def missing_critical() -> Column:
    """A field other than isFlaggedFraud is NULL, or a party name is empty."""
    required = [c for c in LEDGER_COLUMNS if c != "isFlaggedFraud"]
    any_null = F.lit(False)
    for c in required:
        any_null = any_null | F.col(c).isNull()
    return any_null | (F.col("nameOrig") == "") | (F.col("nameDest") == "")


def _known_type(cfg: LedgerConfig) -> Column:
    return F.col("type").isin(*cfg.debit_types, cfg.credit_type)


def _non_positive_amount() -> Column:
    return F.col("amount") <= 0


def _negative_balance() -> Column:
    cond = F.lit(False)
    for c in BALANCE_COLUMNS:
        cond = cond | (F.col(c) < 0)
    return cond


def _same_parties() -> Column:
    return F.col("nameOrig") == F.col("nameDest")


def reconciliation_rules(cfg: LedgerConfig) -> list[Rule]:
    """Balance rules: funds, sender reconciliation, receiver reconciliation."""
    amount, old_o, new_o = F.col("amount"), F.col("oldbalanceOrg"), F.col("newbalanceOrig")
    old_d, new_d = F.col("oldbalanceDest"), F.col("newbalanceDest")
    is_credit = F.col("type") == cfg.credit_type
    tol = F.lit(cfg.balance_tolerance)
    sender_gap = F.when(is_credit, F.abs(old_o + amount - new_o)).otherwise(F.abs(old_o - amount - new_o))
    return [
        ("INSUFFICIENT_FUNDS", ~is_credit & (old_o < amount)),
        ("SENDER_BALANCE_MISMATCH", sender_gap > tol),
        ("RECEIVER_BALANCE_MISMATCH",
         F.col("type").isin(*cfg.receiver_checked_types) & (F.abs(old_d + amount - new_d) > tol)),
    ]


def full_validation_rules(cfg: LedgerConfig) -> list[Rule]:
    """The nine ordered checks of stage 1; the first that applies is the reason."""
    return [
        ("MISSING_CRITICAL", missing_critical()),
        ("INVALID_TYPE", ~_known_type(cfg)),
        ("NON_POSITIVE_AMOUNT", _non_positive_amount()),
        ("NEGATIVE_BALANCE", _negative_balance()),
        ("SAME_SENDER_RECEIVER", _same_parties()),
        *reconciliation_rules(cfg),
    ]


def basic_validation_rules(cfg: LedgerConfig) -> list[Rule]:
    """Five checks in another order and no balance reconciliation."""
    return [
        ("MISSING_CRITICAL", missing_critical()),
        ("NON_POSITIVE_AMOUNT", _non_positive_amount()),
        ("NEGATIVE_BALANCE", _negative_balance()),
        ("SAME_SENDER_RECEIVER", _same_parties()),
        ("INVALID_TYPE", ~_known_type(cfg)),
    ]


# --- party types ----------------------------------------------------------------------------

def party_type(name: Column, customer_label: str, cfg: LedgerConfig) -> Column:
    """Type of a party from its name prefix: customers, merchants, or UNKNOWN."""
    return (F.when(name.startswith(cfg.customer_prefix), F.lit(customer_label))
            .when(name.startswith(cfg.merchant_prefix), F.lit("MERCHANT"))
            .otherwise(F.lit("UNKNOWN")))


# --- segments and bands ---------------------------------------------------------------------

def segment_label(cfg: LedgerConfig) -> Column:
    """Nine customer segments, first match wins, over the rounded mart values."""
    total = F.col("r_score") + F.col("f_score") + F.col("m_score")
    lo_g, hi_g = cfg.growth_total
    lo_m, hi_m = cfg.mass_total
    return first_match([
        ("HIGH_RISK", F.col("fraud_rate") >= _dec(cfg.high_risk_fraud_rate)),
        ("DORMANT", (F.col("recency_days") > cfg.dormant_recency_days) & (F.col("txns_30d") == 0)),
        ("PREMIER", (F.col("r_score") >= cfg.premier_min_score) & (F.col("f_score") >= cfg.premier_min_score)
         & (F.col("m_score") >= cfg.premier_min_score) & (F.col("fraud_rate") < _dec(cfg.premier_max_fraud_rate))),
        ("MERCHANT_HEAVY", (F.col("merchant_exposure_ratio") >= _dec(cfg.merchant_heavy_exposure))
         & (F.col("frequency") >= cfg.merchant_heavy_frequency)),
        ("SURGING_HIGH_VALUE", (F.col("velocity_7d_30d_ratio") >= _dec(cfg.surging_velocity))
         & (F.col("high_value_ratio") >= _dec(cfg.surging_high_value))),
        ("LOYAL_ACTIVE", total >= cfg.loyal_min_total),
        ("GROWTH_POTENTIAL", total.between(lo_g, hi_g)),
        ("MASS_MARKET", total.between(lo_m, hi_m)),
    ], default=F.lit("LOW_ENGAGEMENT"))


def risk_band(cfg: LedgerConfig) -> Column:
    fraud, high_value = F.col("fraud_rate"), F.col("high_value_ratio")
    return first_match([
        ("HIGH", (fraud >= _dec(cfg.band_high_fraud)) | (high_value >= _dec(cfg.band_high_value))),
        ("MEDIUM", (fraud >= _dec(cfg.band_medium_fraud)) | (high_value >= _dec(cfg.band_medium_value))),
    ], default=F.lit("LOW"))


def is_dormant(cfg: LedgerConfig) -> Column:
    """No leg in the last 30 days and none in more than 90."""
    return (F.col("recency_days") > cfg.dormant_recency_days) & (F.col("txns_30d") == 0)


def dormant_bucket() -> Column:
    """Label of a dormant customer by the days since the last leg."""
    days = F.col("recency_days")
    return F.when(days > 365, "DORMANT_365_PLUS").when(days > 180, "DORMANT_181_365").when(days > 90, "DORMANT_91_180")
