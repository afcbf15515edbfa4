"""Row-level patient checks: identities, strict dates, phones, e-mails and
per-hospital data-quality counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.cleansing import (composite_id, email_is_valid, parse_birth_date,
                                   parse_date_strict, person_identity, standardize_gender,
                                   standardize_phone, strip_space)
from ..operators.graph import connected_components
from .silver import stack_patients


def patient_rows(patients: list[DataFrame]) -> DataFrame:
    """Every row of every hospital's patient export in canonical columns."""
    return stack_patients(patients)


def link_identities(patients: list[DataFrame]) -> DataFrame:
    """A person id per patient row from stripped, lower-cased names and the
    birth date, equal across hospitals for the same person."""
    rows = patient_rows(patients)
    return rows.select("patientid", "source_db",
                       person_identity("first_name", "last_name", "dob").alias("person_id"))


def parse_dates_strict(patients: list[DataFrame]) -> DataFrame:
    """Birth dates read only when written exactly as ``yyyy-M-d``."""
    rows = patient_rows(patients)
    return rows.select("patientid", "source_db", F.col("dob").alias("dob_raw"),
                       parse_date_strict("dob").alias("dob"))


def standardize_phones(patients: list[DataFrame]) -> DataFrame:
    rows = patient_rows(patients)
    return rows.select("patientid", "source_db", F.col("phone").alias("phone_raw"),
                       standardize_phone("phone").alias("phone_std"))


def validate_emails(patients: list[DataFrame]) -> DataFrame:
    rows = patient_rows(patients)
    return rows.select("patientid", "source_db", "email",
                       email_is_valid("email").alias("email_valid"))


def patient_quality(patients: list[DataFrame]) -> DataFrame:
    """Per hospital: rows, unreadable birth dates, unknown genders, unusable
    phones and e-mails, and ids that occur on more than one row.

    Row-level flags and per-id counts are both partial aggregates; the
    second level only sees one row per id.
    """
    rows = patient_rows(patients)
    per_id = rows.groupBy("source_db", "patientid").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(parse_birth_date("dob").isNull()).alias("_bad_dob"),
        F.count_if(standardize_gender("gender") == "Unknown").alias("_unknown_gender"),
        F.count_if(standardize_phone("phone").isNull()).alias("_bad_phone"),
        F.count_if(~email_is_valid("email")).alias("_bad_email"))
    return per_id.groupBy("source_db").agg(
        F.sum("_n").cast("long").alias("rows"),
        F.sum("_bad_dob").cast("long").alias("bad_dob"),
        F.sum("_unknown_gender").cast("long").alias("unknown_gender"),
        F.sum("_bad_phone").cast("long").alias("bad_phone"),
        F.sum("_bad_email").cast("long").alias("bad_email"),
        F.count_if(F.col("patientid").isNotNull() & (F.col("_n") > 1)).alias("repeated_ids"))


def identity_memberships(patients: list[DataFrame]) -> DataFrame:
    """``(unified_patient_id, group)`` for every patient row that carries a
    usable identity: a stripped, non-empty SSN, or a person id whose birth
    date part is present."""
    rows = patient_rows(patients).where(F.col("patientid").isNotNull())
    uid = composite_id("patientid", "source_db").alias("unified_patient_id")
    ssn = strip_space("ssn")
    dob_present = F.col("dob").isNotNull() & (F.col("dob") != "")
    by_ssn = rows.where(ssn != "").select(uid, F.concat(F.lit("ssn:"), ssn).alias("group"))
    pid = person_identity("first_name", "last_name", "dob")
    by_person = (rows.where(dob_present & pid.isNotNull())
                 .select(uid, F.concat(F.lit("person:"), pid).alias("group")))
    return by_ssn.unionByName(by_person)


def identity_clusters(patients: list[DataFrame], silver_patients: DataFrame) -> DataFrame:
    """Group patient ids of both hospitals into persons.

    Two ids are linked when any of their rows share an SSN or a dated
    person id, transitively. ``cluster_id`` is the smallest id of the
    cluster; ``cluster_size`` its number of ids.
    """
    nodes = silver_patients.select(F.col("unified_patient_id").alias("node"))
    members = identity_memberships(patients).select(
        F.col("unified_patient_id").alias("node"), "group")
    comp = connected_components(nodes, members)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("unified_patient_id"), F.col("component").alias("cluster_id"),
        "cluster_size")
