"""Spellings of one name, and trails of money; all names and payments are made up for the test."""

from __future__ import annotations

import re
import unicodedata
import uuid
from collections import defaultdict
from decimal import Decimal

from ledgerworks.operators.network import fraud_trail
from ledgerworks.operators.parties import duplicate_parties
from ledgerworks.plans import jobs
from ledgerworks.sources.tables import TableStore


def test_spellings_of_one_name_form_a_group(spark):
    names = {"k3": "C12", "k1": "c12\t", "k2": "Ｃ１２", "k4": "E12", "k5": "C1 2", "k6": "C13", "k7": None, "k8": None}
    customers = spark.createDataFrame(list(names.items()), "customer_id string, external_party_ref string")
    features = spark.createDataFrame([(k, int(k[1]), Decimal(k[1])) for k in names],
                                     "customer_id string, frequency long, monetary decimal(28,2)")
    got = {r.customer_id: tuple(r)[1:] for r in duplicate_parties(customers, features).collect()}
    assert got == {k: (names[k], "k1", int(k[1]), Decimal(k[1]), 11, Decimal(11)) for k in ("k1", "k2", "k3", "k5")}


def test_groups_of_the_ledger(spark, sf001):
    groups = defaultdict(set)
    for r in jobs.dim_customer(spark, sf001).select("customer_id", "external_party_ref").collect():
        plain = unicodedata.normalize("NFKC", r.external_party_ref).lower()
        groups[re.sub(r"[\s\u0085]", "", plain)].add(r.customer_id)
    want = {member: min(group) for group in groups.values() if len(group) > 1 for member in group}
    assert {r.customer_id: r.group_id for r in jobs.duplicate_parties(spark, sf001).collect()} == want and want


def test_trail_follows_the_days(spark, scratch):
    store = TableStore(spark, scratch)
    rows = [("a", "b", 5, 10, 1), ("b", "c", 4, 1, 0), ("b", "c", 5, 2, 0), ("c", "d", 9, 3, 0), ("d", "b", 9, 4, 0), ("d", "e", 8, 5, 0),
            ("x", "d", 2, 6, 1), ("e", "a", 8, 7, 0), ("p", "q", 1, 8, 0), ("q", "p", 2, 9, None)]
    fact = spark.createDataFrame([(a, b, step, Decimal(v), f) for a, b, step, v, f in rows],
                                 "origin_account_id string, destination_account_id string, step int, amount decimal(18,2), isFraud long")
    got = {r.account_id: tuple(int(v) for v in tuple(r)[1:]) for r in fraud_trail(fact, lambda df: store.write(df, uuid.uuid4().hex)).collect()}
    assert got == {"b": (5, 1, 14, 2), "c": (5, 0, 2, 3), "d": (2, 1, 9, 9), "e": (8, 0, 5, 7), "a": (8, 0, 7, 0)}
