"""The person index and the extract that hides persons, on made-up patients of two hospitals."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from billing_lakehouse import queries as q
from billing_lakehouse.plans.persons import deidentified_extract, master_patient_index, person_crosswalk
from billing_lakehouse.plans.patients import identity_clusters
from billing_lakehouse.plans.silver import silver_patients

from .plans import plan_text

A = ("PatientID string, FirstName string, LastName string, MiddleName string, SSN string, PhoneNumber string, "
     "Gender string, DOB string, Address string, ModifiedDate date, Email string, source_db string")
B = A.replace("PatientID", "ID").replace("FirstName", "F_Name").replace("LastName", "L_Name").replace("MiddleName", "M_Name")
DAY = dt.date(2024, 1, 1)


def _row(local, first, last, ssn, phone, gender, dob, days, hospital):
    return (local, first, last, None, ssn, phone, gender, dob, None, DAY + dt.timedelta(days), None, hospital)


@pytest.fixture(scope="module")
def people(spark):
    """One person with three ids, one without usable values, and one who shares nothing."""
    a = [_row("P1", " Ann ", "Old", "1", " 555 ", "F", "1930-01-05", 0, "a"), _row("P1", "ANN", "", "1", "", "U", "soon", 9, "a"),
         _row("P1", "ANN", "", "1", "", "U", "soon", 9, "a"),
         _row("P2", "Bo", "Lee", "2", None, "x", None, 0, "a"), _row("P3", "Ann", "New", "3", "777", None, "1930-01-06", 5, "a")]
    b = [_row("P1", "Amy", "New", "1", None, "M", "01/06/1930", 5, "b"), _row("P9", "Ann", "New", "3", "666", "m", "19300106", 5, "b"),
         _row("P9", "amy", "New", "1", "778", None, None, 5, "b")]
    exports = [spark.createDataFrame(a, A), spark.createDataFrame(b, B)]
    crosswalk = person_crosswalk(identity_clusters(exports, silver_patients(exports))).cache()
    return exports, crosswalk, master_patient_index(exports, crosswalk).cache()


def test_best_record_per_person(people):
    exports, crosswalk, persons = people
    assert {tuple(r) for r in crosswalk.collect()} == {(i, "P1_a") for i in ("P1_a", "P1_b", "P3_a", "P9_b")} | {("P2_a", "P2_a")}
    rows = {r.person_id: tuple(r)[1:] for r in persons.collect()}
    assert rows["P1_a"] == (4, 2, "ANN", "New", "666", "Male", dt.datetime(1930, 1, 6))
    assert rows["P2_a"] == (1, 1, "Bo", "Lee", None, "Unknown", None)
    assert sum(r[0] for r in rows.values()) == silver_patients(exports).count()


CHARGES = ("unified_patient_id string, patientid string, servicedate date, procedurecode string, icdcode string, payorid string, "
           "amount decimal(18,2), paidamount decimal(18,2), transactionid string")


def test_extract_follows_persons_without_naming_them(spark, people):
    _, crosswalk, persons = people
    ids = ("P1_a", "P9_b", "P9_b", "P2_a", None, "P7_a")
    charges = spark.createDataFrame([(i, i, None if n == 2 else dt.date(2015 + 10 * n, 1, 9), "1", "J", "X", Decimal(n), Decimal(0), f"T{n}")
                                     for n, i in enumerate(ids)], CHARGES)
    extract = deidentified_extract(charges, persons, crosswalk, b"made-up secret")
    rows = sorted(extract.collect(), key=lambda r: r.amount)
    tokens = [r.patient_token for r in rows]
    assert tokens[0] == tokens[1] == tokens[2] != tokens[3] and tokens[4:] == [None, None] and len(tokens[0]) == 64
    assert [(r.gender, r.age, r.service_year) for r in rows] == [
        ("Male", 85, 2015), ("Male", 90, 2025), ("Male", None, None), ("Unknown", None, 2045), (None, None, 2055), (None, None, 2065)]
    assert "made-up secret" not in plan_text(extract) and "made-up secret" not in str(rows)
    again = deidentified_extract(charges, persons, crosswalk, b"made-up secret").collect()
    assert {r.patient_token for r in again} == set(tokens)
    other = deidentified_extract(charges, persons, crosswalk, b"another").where("patient_token IS NOT NULL").collect()
    assert not {r.patient_token for r in other} & set(tokens)


def test_index_and_extract_of_whole_tables(spark, data_dir, warehouse):
    """Each patient id belongs to one person, and no charge line is lost or repeated."""
    for root in (f"{data_dir}/sf0.01", f"{data_dir}/odd"):
        persons = q.person_index(spark, root)
        silver = q.cleaned_patients(spark, root)
        assert persons.agg({"records": "sum"}).first()[0] == silver.count()
        assert persons.count() == q.identity_clusters(spark, root).select("cluster_id").distinct().count()
        extract, charges = q.research_extract(spark, root), q.cleaned_transactions(spark, root)
        assert extract.count() == charges.count()
        known = charges.join(silver, "unified_patient_id", "left_semi").count()
        assert extract.where("patient_token IS NOT NULL").count() == known
