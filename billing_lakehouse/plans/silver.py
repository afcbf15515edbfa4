"""Silver layer: clean the raw hospital tables.

Each job is a pure ``DataFrame -> DataFrame`` function. Time is passed in as
``as_of``; no job reads the clock.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.cleansing import (age_on, composite_id, email_is_valid, money, money_text,
                                   parse_birth_date, parse_claim_timestamp,
                                   procedure_code_text, standardize_gender, standardize_phone,
                                   strip_space)
from ..operators.conform import add_missing, lowercase_columns, union_by_name
from ..operators.dedup import latest_per_key
from ..sources.code_list import code_descriptions

AS_OF = _dt.datetime(2025, 1, 1)

#: Hospital B names its patient columns differently; both map to these.
PATIENT_ALIASES = {
    "patientid": ("PatientID", "ID"),
    "first_name": ("FirstName", "F_Name"),
    "last_name": ("LastName", "L_Name"),
    "middlename": ("MiddleName", "M_Name"),
}

SILVER_PATIENT_COLUMNS = ("unified_patient_id", "patientid", "first_name", "last_name",
                          "middlename", "ssn", "phone", "gender", "DOB", "age", "address",
                          "modifieddate", "source_db")



def _first_present(df: DataFrame, names) -> F.Column:
    cols = [F.col(n) for n in names if n in df.columns]
    if not cols:
        return F.lit(None).cast("string")
    return F.coalesce(*cols) if len(cols) > 1 else cols[0]


def stack_patients(patients: list[DataFrame]) -> DataFrame:
    """Stack hospital patient exports by name, mapping each hospital's
    spelling of id and name columns to one canonical column.

    Output columns: patientid, first_name, last_name, middlename, ssn, phone,
    gender, dob (raw text), address, modifieddate, email, source_db.
    """
    stacked = union_by_name(patients)
    lower = {c.lower(): c for c in stacked.columns}

    def raw(name):
        return F.col(lower[name]) if name in lower else F.lit(None).cast("string")

    return stacked.select(
        *[_first_present(stacked, names).alias(out) for out, names in PATIENT_ALIASES.items()],
        raw("ssn").alias("ssn"), raw("phonenumber").alias("phone"), raw("gender").alias("gender"),
        raw("dob").alias("dob"), raw("address").alias("address"),
        raw("modifieddate").alias("modifieddate"), raw("email").alias("email"),
        raw("source_db").alias("source_db"))


def silver_patients(patients: list[DataFrame], as_of: _dt.datetime = AS_OF,
                    standardize_phones: bool = False, flag_emails: bool = False) -> DataFrame:
    """One cleaned row per hospital patient.

    ``unified_patient_id`` is ``<local id>_<hospital>`` so equal local ids of
    two hospitals stay apart. Rows without a local id are left out. Of a
    patient's rows the one with the latest ``modifieddate`` survives. Birth
    date is parsed, gender standardized and age derived at ``as_of``; the
    e-mail address is dropped.

    Two steps suit only some sources and are off by default:
    ``standardize_phones`` rewrites ``phone`` in the international form, and
    ``flag_emails`` adds ``email_valid`` before the address is dropped.
    """
    rows = (stack_patients(patients)
            .where(F.col("patientid").isNotNull())
            .withColumn("unified_patient_id", composite_id("patientid", "source_db")))
    if flag_emails:
        rows = rows.withColumn("email_valid", email_is_valid("email"))
    latest = latest_per_key(rows.drop("email"), ["unified_patient_id"], ["modifieddate"])
    dob = parse_birth_date("dob")
    phone = standardize_phone("phone") if standardize_phones else F.col("phone")
    extra = ["email_valid"] if flag_emails else []
    return latest.select(
        "unified_patient_id", "patientid", "first_name", "last_name", "middlename", "ssn",
        phone.alias("phone"), standardize_gender("gender").alias("gender"), dob.alias("DOB"),
        age_on(dob, as_of).alias("age"), "address", "modifieddate", "source_db", *extra)


def silver_providers(providers: DataFrame) -> DataFrame:
    """Lower-case the column names and keep one copy of fully equal rows."""
    return lowercase_columns(providers).distinct()


#: Defaults of absent columns that are not null.
ABSENT_TEXT = {"procedurecode": "Unknown", "source_file": "unknown"}


def _with_absent(df: DataFrame, columns: Iterable[str], date_type: str) -> DataFrame:
    """Add the source columns that ``df`` lacks; absent amounts become 0 when money is cleaned."""
    return add_missing(df, {c: F.lit(ABSENT_TEXT.get(c)).cast(date_type if c.endswith("date") else "string")
                            for c in columns})


def _with_code_text(df: DataFrame, codes: DataFrame) -> DataFrame:
    """Attach ``cpt_description`` and ``cpt_category`` by ``procedurecode``.

    The code table has one row per code, so the lookup never adds rows.
    """
    lookup = code_descriptions(codes)
    return df.join(lookup, on="procedurecode", how="left")


TRANSACTION_COLUMNS = (
    "transactionid", "encounterid", "patientid", "providerid", "deptid", "visitdate",
    "servicedate", "paiddate", "visittype", "amount", "amounttype", "paidamount", "claimid",
    "payorid", "procedurecode", "icdcode", "lineofbusiness", "medicaidid", "medicareid",
    "insertdate", "modifieddate", "source_db")
SILVER_TRANSACTION_COLUMNS = (*TRANSACTION_COLUMNS, "transaction_date", "cpt_description", "cpt_category",
                              "unified_patient_id")


def _patient_id(columns: Iterable[str]) -> F.Column:
    """The cross-hospital patient id, or one text for all rows of a source without patient ids."""
    return composite_id("patientid", "source_db") if {"patientid", "source_db"} <= set(columns) else F.lit("Unknown")


def clean_transaction_values(transactions: DataFrame) -> DataFrame:
    """The row-level part of transaction cleaning, without the code lookup."""
    df = lowercase_columns(transactions)
    patient_id = _patient_id(df.columns)
    if "servicedate" not in df.columns and "transactiondate" in df.columns:
        df = df.withColumn("servicedate", F.col("transactiondate").cast("date"))
    df = _with_absent(df, TRANSACTION_COLUMNS, "date")
    return df.withColumns({
        "procedurecode": procedure_code_text("procedurecode"),
        "amount": money("amount"),
        "paidamount": money("paidamount"),
        "transaction_date": F.col("servicedate").cast("timestamp_ntz"),
        "unified_patient_id": patient_id,
    })


def silver_transactions(transactions: DataFrame, codes: DataFrame) -> DataFrame:
    """Clean charge lines; every input row gives one output row.

    Procedure codes become text, money becomes ``decimal(18,2)`` (null and
    NaN as 0), the service date becomes ``transaction_date``, and the code
    list's description and category are attached. A column that the source
    lacks is null, but procedure codes and ``unified_patient_id`` are then ``Unknown`` and
    amounts 0. A service date may also be named ``TransactionDate``.
    """
    df = _with_code_text(clean_transaction_values(transactions), codes)
    return df.select(*SILVER_TRANSACTION_COLUMNS)


CLAIM_COLUMNS = (
    "claimid", "patientid", "encounterid", "providerid", "procedurecode", "claim_date",
    "amountclaimed", "amountapproved", "claimstatus", "insurancecompany", "payorid",
    "source_file", "source_db")
SILVER_CLAIM_COLUMNS = (*CLAIM_COLUMNS, "cpt_description", "cpt_category", "unified_patient_id")


def claims_with_hospital(claims: DataFrame, claim_files: DataFrame) -> DataFrame:
    """Claims rows with ``source_db`` from the file manifest (null for a file
    missing from it). The manifest has one row per file."""
    manifest = (claim_files.select("source_file", F.col("source_db").alias("_file_source_db"))
        .dropDuplicates(["source_file"]))
    joined = claims.join(manifest, on="source_file", how="left")
    if "source_db" in claims.columns:
        src = F.coalesce(F.col("source_db"), F.col("_file_source_db"))
        return joined.withColumn("source_db", src).drop("_file_source_db")
    return joined.withColumnRenamed("_file_source_db", "source_db")


def silver_claims(claims: DataFrame, claim_files: DataFrame | None, codes: DataFrame) -> DataFrame:
    """Clean claim rows; nothing is deduplicated.

    The hospital comes from the file manifest, or with none from the claims'
    own ``source_db``. The claim date is parsed from
    its several layouts, amounts become ``decimal(18,2)``, procedure codes are
    stripped and described, and the cross-hospital patient id is derived.
    """
    df = lowercase_columns(claims if claim_files is None else claims_with_hospital(claims, claim_files))
    if "claim_date" not in df.columns and "claimdate" in df.columns:
        df = df.withColumnRenamed("claimdate", "claim_date")
    patient_id = _patient_id(df.columns)
    df = _with_absent(df, CLAIM_COLUMNS, "string")
    df = df.withColumns({
        "procedurecode": strip_space("procedurecode"),
        "claim_date": parse_claim_timestamp("claim_date"),
        "amountclaimed": money_text("amountclaimed"),
        "amountapproved": money_text("amountapproved"),
        "unified_patient_id": patient_id,
    })
    return _with_code_text(df, codes).select(*SILVER_CLAIM_COLUMNS)
