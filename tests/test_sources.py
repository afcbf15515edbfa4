"""File and database sources, on inputs written by the tests."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from decimal import Decimal

import pytest

from billing_lakehouse.plans.bronze import ingest_sources, load_report
from billing_lakehouse.plans.pipeline import run_layers
from billing_lakehouse.plans.silver import silver_transactions
from billing_lakehouse.sinks.csv_export import CSV_OPTIONS
from billing_lakehouse.sinks.warehouse import Warehouse
from billing_lakehouse.sources.claims_dir import CLAIM_COLUMNS, scan_claims_dir
from billing_lakehouse.sources.code_list import scan_code_list
from billing_lakehouse.sources.hospital_files import read_hospital_csv, read_typed_csv

# Made-up claim rows; values hold commas and quotes on purpose.
CLAIMS = [
    {"ClaimID": "C1", "PatientID": "P1", "EncounterID": "E1", "ProviderID": "H1-PROV0001",
     "ProcedureCode": " 0001U", "ClaimDate": "2024-01-05", "AmountClaimed": "1,234.50",
     "AmountApproved": "0", "ClaimStatus": "Approved", "InsuranceCompany": 'Acme "Gold", Inc',
     "PayorID": "PAY1"},
    {"ClaimID": "C2", "PatientID": "P2", "EncounterID": "E2", "ProviderID": "H1-PROV0002",
     "ProcedureCode": "10021", "ClaimDate": "01/05/2024", "AmountClaimed": "12",
     "AmountApproved": "12", "ClaimStatus": " denied", "InsuranceCompany": "Beta",
     "PayorID": None},
]


def _write(path, header, rows):
    def q(v):
        if v is None:
            return ""
        return '"' + v.replace('"', '""') + '"' if any(ch in v for ch in ',"\n') else v
    with open(path, "w") as fh:
        fh.write(",".join(header) + "\n")
        for r in rows:
            fh.write(",".join(q(r.get(k)) for k in header) + "\n")


def test_claims_dir_aligns_by_name(spark, tmp_path):
    folder = tmp_path / "claims"
    folder.mkdir()
    order_a = list(CLAIM_COLUMNS)
    order_b = [c.lower() if c != "ClaimDate" else "claim_date" for c in reversed(CLAIM_COLUMNS)] + ["Notes"]
    _write(folder / "hosp a.csv", order_a, [CLAIMS[0]])
    lowered = {(k.lower() if k != "ClaimDate" else "claim_date"): v for k, v in CLAIMS[1].items()}
    _write(folder / "b_2024.csv", order_b, [{**lowered, "Notes": "x, y"}])
    (folder / "empty.csv").write_text("")
    (folder / "readme.txt").write_text("ClaimID\nZZZ\n")
    got = scan_claims_dir(spark, str(folder))
    assert got.columns == [*CLAIM_COLUMNS, "source_file"]
    rows = {r.ClaimID: r.asDict() for r in got.collect()}
    assert set(rows) == {"C1", "C2"}
    assert rows["C1"] == {**CLAIMS[0], "source_file": "hosp a.csv"}
    assert rows["C2"] == {**CLAIMS[1], "source_file": "b_2024.csv"}


def test_claims_dir_without_readable_file_fails(spark, tmp_path):
    (tmp_path / "empty.csv").write_text("")
    with pytest.raises(FileNotFoundError):
        scan_claims_dir(spark, str(tmp_path))


TABLE_ROWS = {
    "patients": ("PatientID string, FirstName string, DOB string, ModifiedDate date",
                 [("P1", "Ann, Jr", "1980-01-02", dt.date(2024, 1, 1)), ("P2", 'Bo "B"', None, None)]),
    "providers": ("ProviderID string, NPI bigint", [("H1-PROV0001", 12345678901)]),
    "departments": ("DeptID string, Name string", [("DEPT001", "Cardiology")]),
    "encounters": ("EncounterID string, EncounterDate date, ProcedureCode int",
                   [("E1", dt.date(2024, 1, 5), 145), ("E2", None, None)]),
    "billing_transactions": ("TransactionID string, Amount double, PaidAmount double, ServiceDate date",
                             [("T1", float("nan"), 0.0, dt.date(2024, 1, 5)), ("T2", None, -5.5, None)]),
}


def _write_tables(spark, folder, skip=()):
    for name, (schema, rows) in TABLE_ROWS.items():
        if name not in skip:
            spark.createDataFrame(rows, schema).write.options(**CSV_OPTIONS).csv(f"{folder}/{name}.csv")


def test_hospital_csv_round_trip(spark, tmp_path):
    _write_tables(spark, str(tmp_path))
    tables = read_hospital_csv(spark, str(tmp_path), "hospital_a")
    tx = tables["billing_transactions"]
    assert dict(tx.dtypes) == {"TransactionID": "string", "Amount": "double", "PaidAmount": "double",
                               "ServiceDate": "date", "source_db": "string"}
    rows = sorted(tx.collect(), key=lambda r: r.TransactionID)
    assert rows[0].Amount != rows[0].Amount and rows[1].PaidAmount == -5.5
    assert dict(tables["providers"].dtypes)["NPI"] == "bigint"
    assert {r.FirstName for r in tables["patients"].collect()} == {"Ann, Jr", 'Bo "B"'}
    assert dict(tables["encounters"].dtypes)["ProcedureCode"] == "int"


def test_hospital_csv_missing_table_fails(spark, tmp_path):
    _write_tables(spark, str(tmp_path), skip=("departments",))
    with pytest.raises(Exception):
        read_hospital_csv(spark, str(tmp_path), "hospital_a")


def test_code_list_absent_is_empty(spark, tmp_path):
    df = scan_code_list(spark, str(tmp_path / "missing.parquet"))
    assert df.count() == 0 and df.columns == ["procedurecode", "procedure_code_category",
                                              "procedure_description", "code_status"]


def test_code_list_renames_and_strips(spark, tmp_path):
    path = str(tmp_path / "codes.parquet")
    spark.createDataFrame([("Lab", " 0001U", "Test", "Active"), ("Lab", None, "X", "Deleted")],
                          "procedure_code_category string, cpt_code string, "
                          "procedure_code_description string, code_status string").write.parquet(path)
    rows = scan_code_list(spark, path).collect()
    assert [r.procedurecode for r in rows] == ["0001U", None]
    assert rows[0].procedure_description == "Test"
    assert os.path.exists(path)


def test_large_csv_files_are_split(spark, tmp_path):
    """A file is read by several tasks unless one of its made-up values holds a line break."""
    header, names = "PatientID,FirstName", {"plain": 'A "quoted" name', "broken": "two\nlines"}
    for kind, name in names.items():
        escaped = name.replace('"', '""')
        (tmp_path / f"{kind}.csv").write_text("\n".join([header, *[f'P{i},"{escaped}"' for i in range(5000)]]) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        tables = {kind: read_typed_csv(spark, str(tmp_path / f"{kind}.csv")) for kind in names}
        assert tables["plain"].rdd.getNumPartitions() > 3 and tables["broken"].rdd.getNumPartitions() == 1
        for kind, df in tables.items():
            rows = df.collect()
            assert len(rows) == 5000 and {r.FirstName for r in rows} == {names[kind]}
        claims = scan_claims_dir(spark, str(tmp_path))
        assert claims.count() == 10_000 and claims.rdd.getNumPartitions() > 4
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_absent_transaction_columns_get_defaults(spark):
    """A made-up export without codes, payments and patients, whose date has another name."""
    codes = spark.createDataFrame([("1", "Lab", "Test", "Active")], "procedurecode string, procedure_code_category string, "
                                  "procedure_description string, code_status string")
    rows = [("T1", dt.date(2024, 1, 5), 2.5, "a"), ("T1", dt.date(2024, 1, 5), 2.5, "a"), ("T2", None, float("nan"), "a")]
    for schema in ("TransactionID string, TransactionDate date, Amount double, source_db string",
                   "TRANSACTIONID string, transactiondate date, AMOUNT double, SOURCE_DB string"):
        got = silver_transactions(spark.createDataFrame(rows, schema), codes).select(
            "transactionid", "transaction_date", "amount", "paidamount", "procedurecode", "cpt_description", "unified_patient_id")
        first = ("T1", dt.datetime(2024, 1, 5), Decimal("2.50"), Decimal(0), "Unknown", None, "Unknown")
        assert sorted(map(tuple, got.collect()), key=str) == [first, first, ("T2", None, Decimal(0), Decimal(0), "Unknown", None, "Unknown")]


def test_a_hospital_that_breaks_in_its_last_row_is_skipped(spark, tmp_path):
    """Hospital b's made-up transactions end with an amount that is no number."""
    for name in "ab":
        _write_tables(spark, str(tmp_path / name), skip=("billing_transactions",) if name == "b" else ())
    (tmp_path / "b" / "billing_transactions.csv").write_text(
        "TransactionID,Amount\n" + "".join(f"T{i},1.5\n" for i in range(5000)) + "T5000,broken\n")
    (tmp_path / "claims").mkdir()
    for name in "abc":
        _write(tmp_path / "claims" / f"{name}.csv", list(CLAIM_COLUMNS), CLAIMS)
    (tmp_path / "codes.csv").write_text("procedure_code_category,cpt_code,procedure_code_description,code_status\n"
                                        'Lab, 0001U,"Test, ""new""",Active\nLab,,None,\n')
    manifest = spark.createDataFrame([("a.csv", "a"), ("b.csv", "b")], "source_file string, source_db string")
    readers = {name: (lambda name=name: read_hospital_csv(spark, str(tmp_path / name), name)) for name in "ab"}
    warehouse = Warehouse(spark, str(tmp_path / "wh"))
    bronze = ingest_sources(spark, readers, str(tmp_path / "claims"), manifest, str(tmp_path / "codes.csv"), "skip", warehouse)
    assert [r.source_db for r in bronze["skipped_sources"].collect()] == ["b"]
    assert {r.source_db for r in bronze["patients"].collect()} == {"a"}
    assert sorted((r.source_db or "", r.source_file) for r in bronze["claims"].collect()) == [("", "c.csv")] * 2 + [("a", "a.csv")] * 2
    assert [(r.cpt_code, r.procedure_code_description) for r in bronze["cptcodes"].collect()] == [(" 0001U", 'Test, "new"'), (None, "None")]
    run_layers(spark, bronze, warehouse)
    report = {r.source_db: tuple(r)[1:] for r in load_report(warehouse, readers).collect()}
    assert report == {"a": ("loaded", 2, Decimal(0), 0, 2), "b": ("skipped", 0, Decimal(0), 0, 0)}

    strict = Warehouse(spark, str(tmp_path / "strict"))
    with pytest.raises(Exception):
        run_layers(spark, ingest_sources(spark, readers, str(tmp_path / "claims"), manifest, str(tmp_path / "codes.csv")), strict)
    assert not os.path.exists(strict.catalog_path)
