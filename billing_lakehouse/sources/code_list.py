"""The procedure-code list, with the names the rest of the job uses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..functions.cleansing import strip_space
from ..sinks.commits import path_missing
from ..sinks.csv_export import read_csv_export

#: Output columns of the code list scan.
CODE_LIST_COLUMNS = ("procedurecode", "procedure_code_category",
                     "procedure_description", "code_status")
CODE_LIST_SCHEMA = ", ".join(f"{c} string" for c in CODE_LIST_COLUMNS)


def normalize_code_list(raw: DataFrame, code_column: str = "cpt_code") -> DataFrame:
    """Rename the code list and derive a text ``procedurecode``.

    Headers are stripped and lower-cased; the description column becomes
    ``procedure_description``; the code column, stripped of surrounding white
    space, becomes ``procedurecode``. Every input row is kept.
    """
    cols = {c: c.strip().lower() for c in raw.columns}
    df = raw.withColumnsRenamed({k: v for k, v in cols.items() if k != v})
    df = df.withColumnsRenamed({
        n: "procedure_description" for n in df.columns
        if n in ("procedure_code_description", "procedure code descriptions", "description")})
    df = df.withColumnsRenamed({
        n: "procedure_code_category" for n in df.columns
        if n in ("procedure code category", "category")})
    return df.select(strip_space(F.col(code_column.lower())).alias("procedurecode"),
                     "procedure_code_category", "procedure_description", "code_status")


def read_code_list(spark: SparkSession, path: str) -> DataFrame:
    """The code list as it is stored: a headered CSV file if ``path`` ends in ``.csv``, else Parquet."""
    return read_csv_export(spark, path) if path.lower().endswith(".csv") else spark.read.parquet(path)


def scan_code_list(spark: SparkSession, path: str, code_column: str = "cpt_code") -> DataFrame:
    """Read the code list at ``path``; an absent list gives an empty table
    with the same columns."""
    try:
        raw = read_code_list(spark, path)
        _ = raw.schema  # resolve now, so an absent path is caught here
    except AnalysisException as error:
        if not path_missing(error):
            raise
        return spark.createDataFrame([], CODE_LIST_SCHEMA)
    return normalize_code_list(raw, code_column)


def code_descriptions(codes: DataFrame) -> DataFrame:
    """One ``(procedurecode, cpt_description, cpt_category)`` per listed code.

    For a code listed twice the smaller description and its category win; a
    missing description never beats a present one.
    """
    pick = F.min(F.struct(F.col("procedure_description").isNull().alias("_none"),
                          "procedure_description", "procedure_code_category")).alias("_p")
    return (codes.where(F.col("procedurecode").isNotNull())
            .groupBy("procedurecode").agg(pick)
            .select("procedurecode",
                    F.col("_p.procedure_description").alias("cpt_description"),
                    F.col("_p.procedure_code_category").alias("cpt_category")))
