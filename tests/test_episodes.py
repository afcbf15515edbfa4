"""Episodes of care and persons who may be one, against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal
from itertools import combinations

import pytest

from billing_lakehouse import queries as q
from billing_lakehouse.functions.cleansing import parse_birth_date, standardize_phone
from billing_lakehouse.plans.episodes import care_episodes
from billing_lakehouse.plans.patients import identity_clusters, patient_rows
from billing_lakehouse.plans.persons import possible_matches
from billing_lakehouse.sources.tables import read_table

DAY = dt.date(2024, 1, 1)


def test_episodes_of_made_up_encounters(spark):
    """A gap of 30 days continues an episode, one of 31 starts another; repeats and unknown patients are defined."""
    visits = [("a", "E1", "P1", 0), ("a", "E1", "P9", 5), ("b", "E1", "P2", 30), ("a", "E2", "P1", 61), ("a", "E2", "P1", 61), ("a", "E3", "P5", 0)]
    encounters = spark.createDataFrame([(s, e, p, DAY + dt.timedelta(d)) for s, e, p, d in visits],
                                       "source_db string, EncounterID string, PatientID string, EncounterDate date")
    crosswalk = spark.createDataFrame([("P1_a", "P1_a"), ("P2_b", "P1_a"), ("P9_a", "P9_a")], "unified_patient_id string, person_id string")
    charges = spark.createDataFrame([("a", "E1", Decimal(5), Decimal(1)), ("a", "E1", Decimal(5), Decimal(1)), ("b", "E1", Decimal(3), Decimal(0)),
                                     ("b", "E2", Decimal(9), Decimal(9))],
                                    "source_db string, encounterid string, amount decimal(18,2), paidamount decimal(18,2)")
    rows = {tuple(r) for r in care_episodes(encounters, crosswalk, charges).collect()}
    assert rows == {("P1_a", DAY, DAY + dt.timedelta(30), 2, 2, Decimal(13), Decimal(2)),
                    ("P1_a", DAY + dt.timedelta(61), DAY + dt.timedelta(61), 1, 1, Decimal(0), Decimal(0)),
                    ("P5_a", DAY, DAY, 1, 1, Decimal(0), Decimal(0))}


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_each_encounter_is_in_one_episode(spark, data_dir, table_set):
    root = f"{data_dir}/{table_set}"
    rows = q.care_episodes(spark, root).collect()
    assert sum(r.encounters for r in rows) == read_table(spark, root, "encounters").select("source_db", "EncounterID").distinct().count()
    by_person = defaultdict(list)
    for r in rows:
        by_person[r.person_id].append((r.first_date, r.last_date))
    for spans in by_person.values():
        spans.sort()
        assert all((after[0] - before[1]).days > 30 for before, after in zip(spans, spans[1:]))


def _pairs(rows: list[tuple]) -> dict:
    """Compare every two persons; ``rows`` are ``(person, first, last, dob, phone, address)``."""
    traits = defaultdict(lambda: (set(), set(), set(), set()))
    for person, first, last, dob, phone, address in rows:
        first, last, address = ((v or "").strip().lower() for v in (first, last, address))
        for found, value in zip(traits[person], ((first, last) if first and last else None, dob, phone, address)):
            if value:
                found.add(value)
    pairs = {}
    for one, other in combinations(sorted(traits), 2):
        same = tuple(bool(a & b) for a, b in zip(traits[one], traits[other]))
        if (same[0] or same[1]) and (same[2] or same[3]):
            pairs[one, other] = same
    return pairs


@pytest.mark.parametrize("table_set", ["sf0.001", "odd", "made up"])
def test_possible_matches_equal_brute_force(spark, data_dir, table_set):
    if table_set == "made up":
        columns = "PatientID string, FirstName string, LastName string, DOB string, PhoneNumber string, Address string, source_db string, ModifiedDate date, SSN string"
        rows = [("P1", " Ann", "LEE", "1990-01-02", "(555) 010-0001", "1 Oak St ", "a"), ("P2", "ann ", "Lee", "02/01/1990", "5550100001", None, "a"),
                ("P3", "Bo", "Lee", "19900102", None, "1 OAK st", "a"), ("P4", "Ann", "Lee", None, "12345", "", "a"), ("P5", "", "", "", "", "", "a"),
                ("P6", "", "", "", "", "", "a"), ("P7", "Cy", "", "1990-1-2", "555-010-0001", "x", "a"), ("P7", "Ann", "Lee", "", "", "", "a"),
                ("P8", None, None, None, None, None, "a")]
        exports = [spark.createDataFrame([(*r, DAY, None) for r in rows], columns)]
    else:
        exports = [read_table(spark, f"{data_dir}/{table_set}", f"patients_{h}") for h in "ab"]
    if table_set == "made up":
        crosswalk = spark.createDataFrame([(f"P{i}_a", f"P{i}_a") for i in range(1, 9)], "unified_patient_id string, person_id string")
    else:
        ids = patient_rows(exports).selectExpr("patientid || '_' || source_db AS unified_patient_id").where("unified_patient_id IS NOT NULL").distinct()
        crosswalk = identity_clusters(exports, ids).selectExpr("unified_patient_id", "cluster_id AS person_id").cache()
    rows = (patient_rows(exports).selectExpr("*", "patientid || '_' || source_db AS unified_patient_id").join(crosswalk, "unified_patient_id")
            .select("person_id", "first_name", "last_name", parse_birth_date("dob").cast("string"), standardize_phone("phone"), "address").collect())
    got = possible_matches(exports, crosswalk).collect()
    want = _pairs([tuple(r) for r in rows])
    assert {tuple(r)[:2]: tuple(r)[2:] for r in got} == want and len(got) == len(want)
    if table_set == "made up":
        assert want["P1_a", "P2_a"] == (True, False, True, False) and want["P1_a", "P7_a"] == (True, True, True, False) and len(want) == 4
