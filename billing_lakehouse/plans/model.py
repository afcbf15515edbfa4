"""The billing model over one folder of raw tables.

``BillingModel`` builds each layer lazily from the raw tables and memoizes
the DataFrames (plans, not data), so a job that needs, say, the transaction
fact and the patient history plans the shared silver steps once.
"""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..sources.code_list import scan_code_list
from ..sources.tables import read_table, table_path
from . import gold, silver


class BillingModel:
    """Bronze, silver and gold tables derived from the raw tables at ``root``."""

    def __init__(self, spark: SparkSession, root: str, as_of: _dt.datetime = silver.AS_OF):
        self.spark = spark
        self.root = root.rstrip("/")
        self.as_of = as_of
        self._raw: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            self._raw[name] = read_table(self.spark, self.root, name)
        return self._raw[name]

    # silver
    @cached_property
    def code_list(self) -> DataFrame:
        return scan_code_list(self.spark, table_path(self.root, "cpt_codes"))

    @cached_property
    def silver_patients(self) -> DataFrame:
        return silver.silver_patients([self.raw("patients_a"), self.raw("patients_b")], self.as_of)

    @cached_property
    def silver_providers(self) -> DataFrame:
        return silver.silver_providers(self.raw("providers"))

    @cached_property
    def silver_transactions(self) -> DataFrame:
        return silver.silver_transactions(self.raw("billing_transactions"), self.code_list)

    @cached_property
    def silver_claims(self) -> DataFrame:
        return silver.silver_claims(self.raw("claims"), self.raw("claim_files"), self.code_list)

    # gold
    @cached_property
    def patient_history(self) -> DataFrame:
        return gold.scd2_initial(self.silver_patients, self.as_of)

    @cached_property
    def dim_patients(self) -> DataFrame:
        return gold.dim_patients(self.patient_history)

    @cached_property
    def dim_providers(self) -> DataFrame:
        return gold.dim_providers(self.silver_providers)

    @cached_property
    def dim_procedures(self) -> DataFrame:
        return gold.dim_procedures(self.code_list)

    @cached_property
    def dim_departments(self) -> DataFrame:
        return gold.dim_departments(self.raw("departments"))

    @cached_property
    def dim_date(self) -> DataFrame:
        return gold.dim_date(self.silver_transactions, self.silver_claims)

    @cached_property
    def fact_transactions(self) -> DataFrame:
        return gold.fact_transactions(self.silver_transactions, self.patient_history,
                                      self.dim_providers, self.dim_procedures)

    @cached_property
    def fact_claims(self) -> DataFrame:
        return gold.fact_claims(self.silver_claims, self.patient_history,
                                self.dim_providers, self.dim_procedures)
