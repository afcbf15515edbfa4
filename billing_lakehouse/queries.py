"""Named jobs over a folder of raw billing tables.

Each function takes a ``SparkSession`` and the folder holding the raw
Parquet tables and returns the job's result as a lazy ``DataFrame``. Jobs
that publish tables write under the session's warehouse root
(:func:`billing_lakehouse.session.warehouse_root`).
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators.conform import conform_schema as _conform
from .operators.keys import first_in_file_order, with_file_ordinal
from .plans import claims as claim_plans
from .plans import charges, episodes, forecast, kpis, patients, persons, receivables, reports
from .plans.model import BillingModel
from .plans import audit, bronze, history, pipeline, sql_kpis
from .session import run_id, warehouse_root
from .sinks import csv_export
from .sinks.warehouse import Warehouse
from .sources.tables import RAW_TABLES, read_tables, table_path


def _model(spark: SparkSession, root: str) -> BillingModel:
    return BillingModel(spark, root)


def _patient_exports(m: BillingModel) -> list[DataFrame]:
    return [m.raw("patients_a"), m.raw("patients_b")]


def _published(spark: SparkSession, df: DataFrame, name: str, layer: str | None = None) -> DataFrame:
    """Replace table ``name`` in the warehouse with ``df``; return it as written."""
    staged = Warehouse(spark).save(df, name, layer)
    return spark.read.parquet(staged.path)


# Silver tables ---------------------------------------------------------------

def cleaned_patients(spark: SparkSession, root: str) -> DataFrame:
    """Publish and return ``patients_cleaned``."""
    return _published(spark, _model(spark, root).silver_patients, "patients_cleaned")


def cleaned_providers(spark: SparkSession, root: str) -> DataFrame:
    """Publish and return ``providers_cleaned``."""
    return _published(spark, _model(spark, root).silver_providers, "providers_cleaned")


def cleaned_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Publish and return ``transactions_cleaned``."""
    return _published(spark, _model(spark, root).silver_transactions, "transactions_cleaned")


def cleaned_claims(spark: SparkSession, root: str) -> DataFrame:
    """Publish and return ``claims_cleaned``."""
    return _published(spark, _model(spark, root).silver_claims, "claims_cleaned")


def code_list(spark: SparkSession, root: str) -> DataFrame:
    return _model(spark, root).code_list


# Gold tables -----------------------------------------------------------------

def patient_history_initial(spark: SparkSession, root: str) -> DataFrame:
    """Publish and return the first history version, ``dim_patients_scd``."""
    return _published(spark, _model(spark, root).patient_history, "dim_patients_scd")


def patient_dimension(spark: SparkSession, root: str) -> DataFrame:
    return _published(spark, _model(spark, root).dim_patients, "dim_patients")


def provider_dimension(spark: SparkSession, root: str) -> DataFrame:
    return _published(spark, _model(spark, root).dim_providers, "dim_providers")


def procedure_dimension(spark: SparkSession, root: str) -> DataFrame:
    return _published(spark, _model(spark, root).dim_procedures, "dim_procedures")


def department_dimension(spark: SparkSession, root: str) -> DataFrame:
    return _published(spark, _model(spark, root).dim_departments, "dim_departments")


def date_dimension(spark: SparkSession, root: str) -> DataFrame:
    return _published(spark, _model(spark, root).dim_date, "dim_date")


# Headline KPIs -----------------------------------------------------------------

def total_revenue(spark: SparkSession, root: str) -> DataFrame:
    return kpis.total_revenue(_model(spark, root).silver_transactions)


def revenue_by_hospital(spark: SparkSession, root: str) -> DataFrame:
    return kpis.revenue_by_hospital(_model(spark, root).silver_transactions)


def approval_rate(spark: SparkSession, root: str) -> DataFrame:
    return kpis.approval_rate(_model(spark, root).silver_claims)


def denial_rate(spark: SparkSession, root: str) -> DataFrame:
    return kpis.denial_rate(_model(spark, root).silver_claims)


def patient_volume(spark: SparkSession, root: str) -> DataFrame:
    return kpis.patient_volume(_model(spark, root).silver_patients)


def claim_volume(spark: SparkSession, root: str) -> DataFrame:
    return kpis.claim_volume(_model(spark, root).silver_claims)


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return kpis.monthly_revenue(_model(spark, root).silver_transactions)


def processing_time(spark: SparkSession, root: str) -> DataFrame:
    return kpis.processing_time(_model(spark, root).raw("billing_transactions"))


def demographics(spark: SparkSession, root: str) -> DataFrame:
    m = _model(spark, root)
    # Every silver patient opens exactly one current version, so the current
    # history equals silver patients; grouping silver skips the key ranking.
    current = m.silver_patients.withColumn("is_current", F.lit(True))
    return kpis.demographics(current)


def insurance_coverage(spark: SparkSession, root: str) -> DataFrame:
    return kpis.insurance_coverage(_model(spark, root).silver_transactions)


def days_in_ar(spark: SparkSession, root: str) -> DataFrame:
    return kpis.days_in_ar(_model(spark, root).silver_transactions)


def collection_efficiency(spark: SparkSession, root: str) -> DataFrame:
    return kpis.collection_efficiency(_model(spark, root).silver_transactions)


def write_offs(spark: SparkSession, root: str) -> DataFrame:
    return kpis.write_offs(_model(spark, root).silver_transactions)


def patient_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    return kpis.patient_lifetime_value(_model(spark, root).silver_transactions)


def procedure_profitability(spark: SparkSession, root: str) -> DataFrame:
    return kpis.procedure_profitability(_model(spark, root).silver_transactions)


# Reports -----------------------------------------------------------------------

def payment_status(spark: SparkSession, root: str) -> DataFrame:
    return reports.payment_status(_model(spark, root).silver_transactions)


def revenue_rollup(spark: SparkSession, root: str) -> DataFrame:
    return reports.revenue_rollup(_model(spark, root).silver_transactions)


def payer_mix(spark: SparkSession, root: str) -> DataFrame:
    return reports.payer_mix(_model(spark, root).silver_transactions)


def ar_aging(spark: SparkSession, root: str) -> DataFrame:
    return reports.ar_aging_buckets(_model(spark, root).silver_transactions)


def duplicate_transactions(spark: SparkSession, root: str) -> DataFrame:
    return reports.duplicate_transactions(_model(spark, root).raw("billing_transactions"))


def charge_lag(spark: SparkSession, root: str) -> DataFrame:
    m = _model(spark, root)
    return reports.charge_lag(m.raw("billing_transactions"), m.raw("encounters"))


def late_charges(spark: SparkSession, root: str) -> DataFrame:
    return reports.late_charges(_model(spark, root).raw("billing_transactions"))


def unbilled_encounters(spark: SparkSession, root: str) -> DataFrame:
    m = _model(spark, root)
    return reports.unbilled_encounters(m.raw("encounters"), m.raw("billing_transactions"))


def patient_balances(spark: SparkSession, root: str) -> DataFrame:
    return reports.patient_balances(_model(spark, root).silver_transactions)


def provider_productivity(spark: SparkSession, root: str) -> DataFrame:
    return reports.provider_productivity(_model(spark, root).silver_transactions)


def top_procedures(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_procedures(_model(spark, root).silver_transactions)


def cumulative_revenue(spark: SparkSession, root: str) -> DataFrame:
    return reports.cumulative_revenue(_model(spark, root).silver_transactions)


def transaction_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Validate every transaction; publish valid rows onward and failing
    rows, with their reason, to the quarantine table."""
    m = _model(spark, root)
    checked = reports.validate_transactions(m.raw("billing_transactions"), m.raw("encounters"),
                                            m.code_list)
    staged = reports.publish_validated(Warehouse(spark), checked)
    return spark.read.parquet(*[s.path for s in staged]).select(
        "TransactionID", "source_db", "reject_reason")


def referential_integrity(spark: SparkSession, root: str) -> DataFrame:
    return reports.referential_integrity(_model(spark, root))


def claim_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    m = _model(spark, root)
    return reports.claim_reconciliation(m.silver_transactions, m.silver_claims)


def approx_patient_volume(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_patient_volume(_model(spark, root).raw("billing_transactions"))


def approx_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_amount_quantiles(_model(spark, root).raw("billing_transactions"))


# Claims ------------------------------------------------------------------------

def claim_status(spark: SparkSession, root: str) -> DataFrame:
    """Publish and return the claim status table."""
    m = _model(spark, root)
    return _published(spark, claim_plans.claim_final_status(m.raw("claims"), m.raw("claim_files")),
                      "claim_status", "gold")


def payer_denial_rate(spark: SparkSession, root: str) -> DataFrame:
    m = _model(spark, root)
    return claim_plans.denial_rate_by_payer(
        claim_plans.final_claim_rows(m.raw("claims"), m.raw("claim_files")))


def payment_velocity(spark: SparkSession, root: str) -> DataFrame:
    return reports.payer_payment_velocity(_model(spark, root).silver_transactions)


def procedure_denials(spark: SparkSession, root: str) -> DataFrame:
    m = _model(spark, root)
    return claim_plans.denial_rate_by_procedure(
        claim_plans.final_claim_rows(m.raw("claims"), m.raw("claim_files")))


def resubmissions(spark: SparkSession, root: str) -> DataFrame:
    return claim_plans.resubmission_turnaround(_model(spark, root).silver_claims)


# Charges -----------------------------------------------------------------------

def charge_outliers(spark: SparkSession, root: str) -> DataFrame:
    return charges.charge_outliers(_model(spark, root).silver_transactions)


def charge_completeness(spark: SparkSession, root: str) -> DataFrame:
    m = _model(spark, root)
    return charges.encounter_charge_completeness(m.raw("encounters"), m.raw("billing_transactions"))


def collections_forecast(spark: SparkSession, root: str) -> DataFrame:
    return forecast.collections_forecast(_model(spark, root).silver_transactions)


def receivables_rollforward(spark: SparkSession, root: str) -> DataFrame:
    return receivables.receivables_rollforward(_model(spark, root).silver_transactions)


def underpaid_claims(spark: SparkSession, root: str) -> DataFrame:
    m = _model(spark, root)
    return receivables.underpaid_claims(m.silver_claims, m.raw("claim_files"), m.silver_transactions)


# Patient row checks --------------------------------------------------------------

def person_ids(spark: SparkSession, root: str) -> DataFrame:
    return patients.link_identities(_patient_exports(_model(spark, root)))


def strict_birth_dates(spark: SparkSession, root: str) -> DataFrame:
    return patients.parse_dates_strict(_patient_exports(_model(spark, root)))


def standard_phones(spark: SparkSession, root: str) -> DataFrame:
    return patients.standardize_phones(_patient_exports(_model(spark, root)))


def email_flags(spark: SparkSession, root: str) -> DataFrame:
    return patients.validate_emails(_patient_exports(_model(spark, root)))


def patient_quality(spark: SparkSession, root: str) -> DataFrame:
    return patients.patient_quality(_patient_exports(_model(spark, root)))


#: The target columns a patient table is conformed to.
PATIENT_TARGET_COLUMNS = ("unified_patient_id", "first_name", "last_name", "DOB", "gender",
                          "phone", "age", "source_db", "email_valid", "is_current", "end_date",
                          "coverage", "amount_due")


def conformed_patients(spark: SparkSession, root: str) -> DataFrame:
    return _conform(_model(spark, root).raw("patients_b"), PATIENT_TARGET_COLUMNS)


def identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    m = _model(spark, root)
    return patients.identity_clusters(_patient_exports(m), m.silver_patients)


def _crosswalk(m: BillingModel) -> DataFrame:
    return persons.person_crosswalk(patients.identity_clusters(_patient_exports(m), m.silver_patients))


def care_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Each person's episodes of care across hospitals, with what they were billed and paid."""
    m = _model(spark, root)
    return episodes.care_episodes(m.raw("encounters"), _crosswalk(m), m.silver_transactions)


def match_review(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of persons for staff to check, since they may be one and the same."""
    m = _model(spark, root)
    return persons.possible_matches(_patient_exports(m), _crosswalk(m))


def _person_tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Publish the person table and the crosswalk together; return both as written."""
    m, wh = _model(spark, root), Warehouse(spark)
    clusters = patients.identity_clusters(_patient_exports(m), m.silver_patients)
    crosswalk = wh.stage(persons.person_crosswalk(clusters), "person_crosswalk", "gold")
    ids = spark.read.parquet(crosswalk.path)
    index = wh.stage(persons.master_patient_index(_patient_exports(m), ids), "master_patient_index", "gold")
    wh.commit([crosswalk, index])
    return spark.read.parquet(index.path), ids


def person_index(spark: SparkSession, root: str) -> DataFrame:
    """Publish one best record per person and the crosswalk from every patient id; return the records."""
    return _person_tables(spark, root)[0]


#: Session setting that holds the secret behind patient tokens. Spark hides settings so named in its logs.
TOKEN_SECRET_CONF = "spark.billing_lakehouse.token.secret"


def research_extract(spark: SparkSession, root: str) -> DataFrame:
    """Publish and return billing lines that follow a person across hospitals without telling who it is.

    The secret is ``spark.billing_lakehouse.token.secret``. Without that setting a random one is drawn and
    forgotten, so tokens agree within this extract but with no other.
    """
    secret = (spark.conf.get(TOKEN_SECRET_CONF, None) or secrets.token_hex(32)).encode()
    index, crosswalk = _person_tables(spark, root)
    extract = persons.deidentified_extract(_model(spark, root).silver_transactions, index, crosswalk, secret)
    return _published(spark, extract, "research_extract", "gold")


def code_list_ordinals(spark: SparkSession, root: str) -> DataFrame:
    return with_file_ordinal(spark.read.parquet(table_path(root, "cpt_codes")))


def first_listed_codes(spark: SparkSession, root: str) -> DataFrame:
    """The code list with each code's first listing only, before any revised description."""
    return first_in_file_order(spark.read.parquet(table_path(root, "cpt_codes")), ["cpt_code"])


# Publication -------------------------------------------------------------------

def _warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark)


def _raw_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return read_tables(spark, root, RAW_TABLES)


def bronze_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Publish the seven bronze tables; one row per table with its rows."""
    return bronze.ingest_bronze(spark, _raw_tables(spark, root), _warehouse(spark))


def raw_column_audit(spark: SparkSession, root: str) -> DataFrame:
    """Profile every column of the nine raw tables and publish the audit."""
    wh = _warehouse(spark)
    staged = wh.save(audit.column_audit(_raw_tables(spark, root)), "column_audit", layer="gold")
    return spark.read.parquet(staged.path)


def raw_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Export the nine raw tables as CSV folders under the warehouse root."""
    return csv_export.export_tables(spark, _raw_tables(spark, root),
                                    f"{warehouse_root(spark)}/exports/raw")


def raw_publication(spark: SparkSession, root: str) -> DataFrame:
    """Load the nine raw tables and return the column manifest."""
    return audit.publish_with_manifest(spark, _warehouse(spark), _raw_tables(spark, root))


# Patient history -------------------------------------------------------------------

REPLAY_FIRST, REPLAY_LAST = _dt.date(2021, 1, 1), _dt.date(2024, 12, 1)
#: Months merged per replay step: each step rewrites the history once and
#: records its last month, so larger steps cost less and resume coarser.
REPLAY_STEP = 24


def replay_state_dir(spark: SparkSession, root: str) -> str:
    """Where the replay of the patient files at ``root`` keeps its progress.

    It depends on the files' paths, sizes and modification times, so a replay
    of changed files starts anew.
    """
    digest = hashlib.sha1(root.rstrip("/").encode())
    for table in ("patients_a", "patients_b"):
        meta = F.col("_metadata")
        files = (spark.read.parquet(table_path(root, table))
                 .select(meta["file_path"], meta["file_size"], meta["file_modification_time"]).distinct()
                 .agg(F.sum(F.xxhash64("*").cast("decimal(38,0)")), F.count("*")).first())
        digest.update(repr(tuple(files)).encode())
    digest = digest.hexdigest()[:12]
    return f"{warehouse_root(spark)}/_state/history_replay/{digest}"


def replayed_history(spark: SparkSession, root: str) -> DataFrame:
    """The patient history after merging the monthly snapshots of 2021-01 to
    2024-12 in order; resumes after the last completed month."""
    m = _model(spark, root)
    replay = history.HistoryReplay(spark, replay_state_dir(spark, root), step_months=REPLAY_STEP)
    return replay.run(_patient_exports(m), REPLAY_FIRST, REPLAY_LAST)


def version_at_service(spark: SparkSession, root: str) -> DataFrame:
    """Each transaction with the patient version valid on its service date."""
    return history.version_at(_model(spark, root).silver_transactions,
                              replayed_history(spark, root))


# Claim denial model ------------------------------------------------------------------


# The whole job -----------------------------------------------------------------------

def medallion(spark: SparkSession, root: str) -> DataFrame:
    """Run and publish every layer into the session's warehouse."""
    return pipeline.medallion_run(spark, root, _warehouse(spark))


def clean_layers_export(spark: SparkSession, root: str) -> DataFrame:
    """Run every layer, then export the silver and gold tables as CSV folders under the warehouse root."""
    wh = _warehouse(spark)
    pipeline.medallion_run(spark, root, wh)
    names = {*pipeline.PUBLISHED["silver"], *pipeline.PUBLISHED["gold"]}
    return csv_export.export_layers(wh, f"{warehouse_root(spark)}/exports", names=names)


def headline_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Run every layer, name its tables in the session's catalog and ask for the headline KPIs in SQL."""
    wh = _warehouse(spark)
    pipeline.medallion_run(spark, root, wh)
    wh.register_views()
    return sql_kpis.headline_kpis(spark)
