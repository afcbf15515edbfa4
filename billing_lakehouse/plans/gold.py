"""Gold layer: the star schema.

Dimensions carry dense 0-based surrogate keys in code-point order of their
natural key; facts resolve those keys with left lookups that never add or
remove fact rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import calendar_columns, date_key, day_start
from ..operators.conform import as_of_literal
from ..operators.keys import attach_dense_key
from .silver import AS_OF

HISTORY_COLUMNS = ("unified_patient_id", "first_name", "last_name", "DOB", "gender", "phone",
                   "age", "source_db", "patient_key", "effective_date", "end_date", "is_current")
DIM_PATIENT_COLUMNS = HISTORY_COLUMNS[:9]


def dim_providers(silver_providers: DataFrame) -> DataFrame:
    """Cleaned provider rows plus ``provider_key`` from ``providerid`` alone."""
    df = silver_providers.withColumn("providerid", F.col("providerid").cast("string"))
    return attach_dense_key(df, "providerid", "provider_key").select(
        *silver_providers.columns, "provider_key")


def dim_procedures(code_list: DataFrame) -> DataFrame:
    """The code list plus ``procedure_key`` per code text; repeated codes
    share a key and a null code gets a null key."""
    return attach_dense_key(code_list, "procedurecode", "procedure_key").select(
        *code_list.columns, "procedure_key")


def dim_departments(departments: DataFrame) -> DataFrame:
    """Distinct ``(deptid, name)`` pairs with a key per ``deptid``; names
    are compared as raw text and the hospital is not part of the row."""
    pairs = departments.select(F.col("DeptID").alias("deptid"), F.col("Name").alias("name")).distinct()
    return attach_dense_key(pairs, "deptid", "department_key").select(
        "deptid", "name", "department_key")


def dim_date(silver_transactions: DataFrame, silver_claims: DataFrame) -> DataFrame:
    """One row per calendar day on which a transaction or claim occurs."""
    days = (silver_transactions.select(day_start("transaction_date").alias("date"))
            .union(silver_claims.select(day_start("claim_date").alias("date")))
            .where(F.col("date").isNotNull()).distinct())
    return days.select("date", *[v.alias(k) for k, v in calendar_columns("date").items()])


def scd2_initial(silver_patients: DataFrame, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Open the first history version of every patient at ``as_of``.

    ``patient_key`` is the dense rank of ``unified_patient_id``.
    """
    keyed = attach_dense_key(silver_patients, "unified_patient_id", "patient_key")
    return keyed.select(
        *DIM_PATIENT_COLUMNS[:8], "patient_key",
        as_of_literal(as_of).alias("effective_date"),
        F.lit(None).cast("timestamp_ntz").alias("end_date"),
        F.lit(True).alias("is_current"))


def dim_patients(history: DataFrame) -> DataFrame:
    """The current history rows without history columns; SSN and address
    are never part of it."""
    return history.where(F.col("is_current")).select(*DIM_PATIENT_COLUMNS)


def _key_lookups(fact: DataFrame, patients: DataFrame, providers: DataFrame,
                 procedures: DataFrame) -> DataFrame:
    patient_keys = patients.where(F.col("is_current")).select("unified_patient_id", "patient_key")
    provider_keys = (providers.select("providerid", "provider_key").distinct())
    procedure_keys = (procedures.select("procedurecode", "procedure_key")
        .where(F.col("procedurecode").isNotNull()).distinct())
    return (fact.join(patient_keys, "unified_patient_id", "left")
            .join(provider_keys, "providerid", "left")
            .join(procedure_keys, "procedurecode", "left"))


def fact_transactions(silver_transactions: DataFrame, history: DataFrame,
                      providers: DataFrame, procedures: DataFrame) -> DataFrame:
    """Every cleaned transaction plus patient, provider, procedure and date keys.

    The patient key is that of the current history version. Lookups have
    one row per key, so the row count and amount total equal the silver
    table's. ``date_key`` is the ``yyyyMMdd`` key that ``dim_date`` holds for
    the transaction's day.
    """
    df = _key_lookups(silver_transactions, history, providers, procedures)
    return df.select(*silver_transactions.columns, "patient_key", "provider_key",
                     "procedure_key", day_start("transaction_date").alias("date"),
                     date_key("transaction_date").alias("date_key"))


def fact_claims(silver_claims: DataFrame, history: DataFrame, providers: DataFrame,
                procedures: DataFrame) -> DataFrame:
    """Every cleaned claim plus patient, provider, procedure and date keys;
    resubmitted and repeated claims stay separate rows."""
    df = _key_lookups(silver_claims, history, providers, procedures)
    return df.select(*silver_claims.columns, "patient_key", "provider_key",
                     "procedure_key", day_start("claim_date").alias("date"),
                     date_key("claim_date").alias("date_key"))

