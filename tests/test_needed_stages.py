"""Jobs run no stage beyond those whose tables they read."""

from __future__ import annotations

import shutil

from ledgerworks.plans import jobs
from ledgerworks.plans.stages import STAGE_ORDER


def stages_after(spark, sf0001, folder, job):
    """The stages that `job` finishes on a ledger nobody has read before."""
    shutil.copy(f"{sf0001}/ledger_raw.parquet", folder)
    job(spark, folder).collect()
    store = jobs.built_store(spark, folder, upto="clean")
    return [stage for stage in STAGE_ORDER if store.stage_fingerprint(stage)]


def test_fraud_share_needs_staging_only(spark, sf0001, scratch):
    assert stages_after(spark, sf0001, scratch, jobs.fraud_pct) == ["clean"]


def test_fraud_classifier_needs_staging_only(spark, sf0001, scratch):
    assert stages_after(spark, sf0001, scratch, jobs.fraud_classifier) == ["clean"]


def test_merchant_concentration_needs_the_star_only(spark, sf0001, scratch):
    assert stages_after(spark, sf0001, scratch, jobs.merchant_concentration) == ["clean", "star"]
