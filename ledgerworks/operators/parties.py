"""Customers that appear under several spellings of one name."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerworks.schema import TOTAL


@F.pandas_udf(StringType())
def _compatible(names: pd.Series) -> pd.Series:
    return names.map(lambda name: unicodedata.normalize("NFKC", name), na_action="ignore")


def with_plain_name(parties: DataFrame, name: str) -> DataFrame:
    """Add `plain_name`: the name in compatible characters (NFKC), in lower case and without white space.

    Only names with characters beyond ASCII, few in a ledger, leave the JVM for it.
    """
    plain = F.octet_length(name) == F.char_length(name)
    both = parties.where(plain | F.col(name).isNull()).withColumn("plain_name", F.col(name)).unionByName(
        parties.where(~plain).withColumn("plain_name", _compatible(name)))
    return both.withColumn("plain_name", F.regexp_replace(F.lower("plain_name"), r"\p{IsWhite_Space}", ""))


def duplicate_parties(customers: DataFrame, features: DataFrame) -> DataFrame:
    """Customers whose plain name is that of another one, with their own figures and those of the group.

    Groups are found on names alone, so only the few customers that belong to one meet the feature mart.
    """
    same = Window.partitionBy("plain_name")
    groups = (with_plain_name(customers.select("customer_id", "external_party_ref"), "external_party_ref")
              .where(F.col("plain_name").isNotNull())
              .withColumn("group_id", F.min("customer_id").over(same)).withColumn("_members", F.count(F.lit(1)).over(same))
              .where("_members > 1").drop("plain_name", "_members"))
    group = Window.partitionBy("group_id")
    return groups.join(features.select("customer_id", "frequency", "monetary"), "customer_id").select(
        "customer_id", "external_party_ref", "group_id", "frequency", F.col("monetary").cast(TOTAL).alias("monetary"),
        F.sum("frequency").over(group).alias("group_frequency"), F.sum("monetary").over(group).cast(TOTAL).alias("group_monetary"))
