"""Column audits, publication manifests and reference checks with rows stated by hand."""

from __future__ import annotations

import datetime as dt

from billing_lakehouse.plans.audit import column_audit, publish_with_manifest
from billing_lakehouse.plans.model import BillingModel
from billing_lakehouse.plans.reports import referential_integrity
from billing_lakehouse.sinks.warehouse import Warehouse

from .plans import plan_text


def _tables(spark):
    rows = [(1, "", float("nan"), None), (None, None, 1.5, None), (3, "x", None, None)]
    return {"visits": spark.createDataFrame(rows, "id int, `a b` string, amount double, day date"),
            "none": spark.createDataFrame([], "flag boolean, at timestamp_ntz")}


def test_column_audit(spark):
    assert {tuple(r) for r in column_audit(_tables(spark)).collect()} == {
        ("visits", "id", "int", 3, 1), ("visits", "a b", "string", 3, 1), ("visits", "amount", "double", 3, 1),
        ("visits", "day", "date", 3, 3), ("none", "flag", "boolean", 0, 0), ("none", "at", "timestamp_ntz", 0, 0)}


def test_audit_of_written_tables_reads_none_of_them(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    staged = [wh.stage(df, name, "gold", partition_by="day" if name == "visits" else None, count_nulls=True)
              for name, df in _tables(spark).items()]
    tables = {s.table_name: spark.read.parquet(s.path) for s in staged}
    audit = column_audit(tables, staged)
    assert "Scan parquet" not in plan_text(audit)
    assert sorted(map(tuple, audit.collect())) == sorted(map(tuple, column_audit(tables).collect()))


def test_publication_manifest(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    tables = _tables(spark)
    assert {tuple(r) for r in publish_with_manifest(spark, wh, tables).collect()} == {
        ("visits", "id", "INTEGER", 3), ("visits", "a b", "STRING", 3), ("visits", "amount", "FLOAT", 3), ("visits", "day", "TIMESTAMP", 3),
        ("none", "flag", "BOOLEAN", 0), ("none", "at", "TIMESTAMP", 0)}
    publish_with_manifest(spark, wh, {"visits": tables["visits"].limit(1)})
    assert wh.read("visits").count() == 1 and wh.read("none").count() == 0


def test_referential_integrity(spark, data_dir, tmp_path):
    """Made-up tables: each link has references that find no row, among them ids of the other hospital."""
    day = dt.date(2024, 1, 1)
    made = {
        "patients_a": ("PatientID string, source_db string, ModifiedDate date", [("P1", "a", day)]),
        "patients_b": ("ID string, source_db string, ModifiedDate date", [("P2", "b", day)]),
        "departments": ("DeptID string, Name string, source_db string", [("D1", "x", "a")]),
        "providers": ("ProviderID string, DeptID string, source_db string", [("R1", "D1", "a"), ("R2", "D1", "b"), ("R3", None, "a")]),
        "encounters": ("EncounterID string, PatientID string, ProviderID string, source_db string",
                       [("E1", "P1", "R1", "a"), ("E2", "P2", "R9", "a")]),
        "claim_files": ("source_file string, source_db string", [("f", "a")]),
        "claims": ("ClaimID string, PatientID string, ProcedureCode string, source_file string",
                   [("C1", "P1", "1", "f"), ("C2", "P2", "1", "f"), ("C3", "P1", "1", "lost")]),
        "billing_transactions": ("TransactionID string, EncounterID string, PatientID string, ProviderID string, DeptID string, ClaimID string, "
                                 "ProcedureCode int, source_db string",
                                 [("T1", "E1", "P1", "R1", "D1", "C1", 1, "a"), ("T2", "E1", "P1", "R1", "D2", "C9", 2, "b"),
                                  ("T3", "E7", None, "R7", "D1", None, 1, "a")]),
        "cpt_codes": ("procedure_code_category string, cpt_code string, procedure_code_description string, code_status string", [("x", "1", "y", "z")]),
    }
    for name, (schema, rows) in made.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    got = [tuple(r) for r in referential_integrity(BillingModel(spark, str(tmp_path))).collect()]
    assert sorted(got) == [
        ("claim_file", 3, 1), ("claim_patient", 3, 2), ("encounter_patient", 2, 1), ("provider_department", 3, 2),
        ("transaction_encounter", 3, 2), ("transaction_patient", 3, 2), ("transaction_procedure", 3, 1), ("transaction_provider", 3, 1)]
