"""Keep each claim's final status current as claim files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.cleansing import first_letter_upper
from ..plans.claims import CLAIM_STATUS_COLUMNS
from .keyed_table import KeyedTable

KEYS = ["source_db", "ClaimID"]


def claim_aggregates(rows: DataFrame) -> DataFrame:
    """Per claim: its best row (latest arrival), its files and its row count.

    Every part is an associative aggregate, so Spark keeps it as streaming
    state and emits a claim's complete values whenever a file touches it.
    """
    best = F.max(F.struct("received_at", "source_file", "ClaimStatus")).alias("best")
    return rows.groupBy(*KEYS).agg(best, F.collect_set("source_file").alias("files"),
                                   F.count(F.lit(1)).alias("rows"))


def maintain_claim_status(spark: SparkSession, landing: str, schema: StructType,
                          claim_files: DataFrame, result_path: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> KeyedTable:
    """Upsert each arriving claim file into the claim status table.

    Rows of files missing from the manifest are left out. The manifest is a
    static table joined to every micro-batch, broadcast after a size check.
    The per-claim aggregates live in the stream's state; each micro-batch
    replaces the rows of the claims it touched.
    """
    table = KeyedTable(spark, result_path, KEYS)
    manifest = claim_files.select("source_file", "source_db", "received_at")
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    rows = reader.load(landing).join(manifest, "source_file", "inner")
    query = (claim_aggregates(rows).writeStream.outputMode("update")
             .foreachBatch(lambda df, batch_id: table.apply(df, batch_id))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return table


def claim_status_view(partials: DataFrame) -> DataFrame:
    """The claim status columns from the stored partials."""
    return partials.select(
        *KEYS, first_letter_upper(F.col("best.ClaimStatus")).alias("final_status"),
        F.col("best.source_file").alias("final_file"),
        F.size("files").cast("long").alias("submissions"), "rows").select(*CLAIM_STATUS_COLUMNS)
