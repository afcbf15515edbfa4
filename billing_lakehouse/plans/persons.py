"""One best record per person across hospitals, and extracts that hide who the person is."""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.cleansing import composite_id, parse_birth_date, standardize_gender, standardize_phone, strip_space
from .patients import patient_rows

#: Ages above this are given as one more, since few people are older.
OLDEST_STATED_AGE = 89


def person_crosswalk(clusters: DataFrame) -> DataFrame:
    """``(unified_patient_id, person_id)`` from :func:`~billing_lakehouse.plans.patients.identity_clusters`."""
    return clusters.select("unified_patient_id", F.col("cluster_id").alias("person_id"))


def _dated(value: Column, usable: Column) -> Column:
    """``value`` behind its row's age, if usable: the smallest was modified last. Undated rows are oldest."""
    age = F.coalesce(-F.unix_date("modifieddate"), F.lit((1 << 31) - 1))
    return F.when(usable, F.struct(age.alias("age"), value.alias("value")))


def master_patient_index(patients: list[DataFrame], crosswalk: DataFrame) -> DataFrame:
    """One row per person, each field chosen on its own from all export rows of the person's ids.

    Names and phone lose surrounding white space. Gender and birth date are standardized first, so an
    unreadable one never hides an older readable one. The choice is an aggregate and combines map-side.
    """
    rows = (patient_rows(patients).withColumn("unified_patient_id", composite_id("patientid", "source_db"))
            .join(crosswalk, "unified_patient_id"))
    texts = {c: strip_space(c) for c in ("first_name", "last_name", "phone")}
    gender, birth = standardize_gender("gender"), parse_birth_date("dob")
    fields = {**{c: _dated(t, t != "") for c, t in texts.items()},
              "gender": _dated(gender, gender != "Unknown"), "DOB": _dated(birth, birth.isNotNull())}
    records = rows.groupBy("person_id", "unified_patient_id").agg(
        F.min("source_db").alias("source_db"), *[F.min(field).alias(name) for name, field in fields.items()])
    return records.groupBy("person_id").agg(
        F.count("*").alias("records"), F.count_distinct("source_db").alias("hospitals"),
        *[F.min(c)["value"].alias(c) for c in texts],
        F.coalesce(F.min("gender")["value"], F.lit("Unknown")).alias("gender"), F.min("DOB")["value"].alias("DOB"))


def possible_matches(patients: list[DataFrame], crosswalk: DataFrame) -> DataFrame:
    """Pairs of persons who share a full name or birth date, and also a phone or address.

    A person has every value of any export row of their ids. Case and surrounding white space of names
    and addresses do not matter, and empty values match nothing. Persons meet only on an identity and a
    contact together, so a common name or a clinic's phone alone brings no rows together.
    """
    rows = (patient_rows(patients).withColumn("unified_patient_id", composite_id("patientid", "source_db"))
            .join(crosswalk, "unified_patient_id"))
    first, last, address = (F.lower(strip_space(c)) for c in ("first_name", "last_name", "address"))

    def values(**kinds: Column) -> DataFrame:
        """``(person_id, kind, value)``, each once."""
        found = F.array(*[F.struct(F.lit(kind).alias("kind"), value.alias("value")) for kind, value in kinds.items()])
        return rows.select("person_id", F.inline(found)).where("value != ''").distinct()

    name = F.when((first != "") & (last != ""), F.to_json(F.array(first, last)))
    identities = values(name=name, dob=parse_birth_date("dob").cast("string")).select("person_id", F.struct("kind", "value").alias("identity"))
    contacts = values(phone=standardize_phone("phone"), address=address).select("person_id", F.struct("kind", "value").alias("contact"))
    traits = identities.join(contacts, "person_id")
    one, other = (traits.withColumnRenamed("person_id", f"person_id_{n}") for n in (1, 2))
    pairs = one.join(other, ["identity", "contact"]).where("person_id_1 < person_id_2")
    return pairs.groupBy("person_id_1", "person_id_2").agg(
        *[F.max(F.col(f"{trait}.kind") == kind).alias(f"same_{kind}")
          for trait, kind in (("identity", "name"), ("identity", "dob"), ("contact", "phone"), ("contact", "address"))])


def keyed_token(secret: bytes):
    """A function from an id column to its HMAC-SHA-256 in hex.

    The secret travels with the function's code only. It is no literal of the plan, so neither ``explain`` nor an
    event log shows it, and without it no token can be worked out from an id.
    """
    @F.pandas_udf("string")
    def token(ids: pd.Series) -> pd.Series:
        return ids.map(lambda i: hmac.new(secret, i.encode(), hashlib.sha256).hexdigest(), na_action="ignore")
    return token


def deidentified_extract(silver_transactions: DataFrame, persons: DataFrame, crosswalk: DataFrame,
                         secret: bytes) -> DataFrame:
    """Every charge line with a token for its person in place of all names, numbers and dates.

    A person has one token at all hospitals, the same on every run with the same ``secret``. Ages above 89
    are given as 90. A line whose patient is unknown has no token, gender or age.
    """
    known = (crosswalk.join(persons.select("person_id", "gender", "DOB", keyed_token(secret)("person_id").alias("patient_token")),
                            "person_id").drop("person_id"))
    age = F.floor(F.datediff("servicedate", F.col("DOB").cast("date")) / 365.25).cast("int")
    return silver_transactions.join(known, "unified_patient_id", "left").select(
        "patient_token", "gender", F.when(age > OLDEST_STATED_AGE, OLDEST_STATED_AGE + 1).otherwise(age).alias("age"),
        F.year("servicedate").alias("service_year"), "procedurecode", "icdcode", "payorid", "amount", "paidamount")
