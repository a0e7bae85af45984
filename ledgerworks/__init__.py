"""ledgerworks: transaction-ledger analytics on Spark.

The package turns raw mobile-money transaction deliveries into a cleaned
staging table, a star schema (customer and account dimensions, a transaction
fact), per-customer recency / frequency / monetary and risk features, customer
segments and risk bands, and a set of reports over them.

Every operator is a function from DataFrames to a DataFrame built from Spark's
built-in expressions, so Catalyst can prune, push down and code-generate the
whole plan. Global rankings (quintiles, Pareto ranks, percent ranks, tile
thresholds) go through :mod:`ledgerworks.operators.ranking`, which numbers rows
exactly without funnelling a whole table through one task.
"""

from ledgerworks.config import LedgerConfig, RunContext

__all__ = ["LedgerConfig", "RunContext"]
