"""Column lists and types of the ledger and of the tables built from it."""

from __future__ import annotations

from pyspark.sql import types as T

# The 11 ledger columns in delivery order; note the spellings oldbalanceOrg and newbalanceOrig.
LEDGER_COLUMNS = ("step", "type", "amount", "nameOrig", "oldbalanceOrg", "newbalanceOrig",
                  "nameDest", "oldbalanceDest", "newbalanceDest", "isFraud", "isFlaggedFraud")
MONEY_COLUMNS = ("amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest")
BALANCE_COLUMNS = ("oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest")
TEXT_COLUMNS = ("type", "nameOrig", "nameDest")
FLAG_COLUMNS = ("isFraud", "isFlaggedFraud")

LEDGER_SCHEMA = T.StructType([
    T.StructField("step", T.IntegerType()),
    T.StructField("type", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("nameOrig", T.StringType()),
    T.StructField("oldbalanceOrg", T.DoubleType()),
    T.StructField("newbalanceOrig", T.DoubleType()),
    T.StructField("nameDest", T.StringType()),
    T.StructField("oldbalanceDest", T.DoubleType()),
    T.StructField("newbalanceDest", T.DoubleType()),
    T.StructField("isFraud", T.LongType()),
    T.StructField("isFlaggedFraud", T.LongType()),
])

LEDGER_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in LEDGER_COLUMNS])

MONEY = T.DecimalType(18, 2)
TOTAL = T.DecimalType(28, 2)
RATIO = T.DecimalType(7, 6)
FLAG = T.ByteType()

STAGING_COLUMNS = ("transaction_id",) + LEDGER_COLUMNS + ("source_hash",)
REJECT_COLUMNS = ("reject_id",) + LEDGER_COLUMNS + ("reject_reason", "source_hash")
DIM_CUSTOMER_COLUMNS = ("customer_id", "external_party_ref", "customer_type", "source_system", "created_at")
DIM_ACCOUNT_COLUMNS = ("account_id", "account_number", "customer_id", "account_type", "account_status",
                       "open_step", "created_at")
FACT_COLUMNS = ("transaction_sk", "source_hash", "step", "transaction_type", "amount", "origin_account_id",
                "destination_account_id", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest",
                "newbalanceDest", "isFraud", "isFlaggedFraud", "created_at")
FEATURE_COLUMNS = ("customer_id", "recency_days", "frequency", "monetary", "avg_txn_amount", "fraud_rate",
                   "high_value_ratio", "merchant_exposure_ratio", "txns_7d", "txns_30d",
                   "velocity_7d_30d_ratio", "net_flow", "as_of_date")
SEGMENT_COLUMNS = ("customer_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score",
                   "rfm_score_total", "fraud_rate", "avg_txn_amount", "high_value_ratio",
                   "merchant_exposure_ratio", "txns_7d", "txns_30d", "velocity_7d_30d_ratio", "net_flow",
                   "segment_label", "risk_band", "as_of_date")

# The seven tables a full run writes, in load order.
STAGE_TABLES = ("staging_transactions", "staging_transactions_rejects", "dim_customer", "dim_account",
                "fact_transaction", "mart_customer_features", "mart_customer_segments")
