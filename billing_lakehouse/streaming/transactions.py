"""Streaming jobs over arriving transaction files.

Files land in a folder; Spark's file source picks up new files in arrival
order. Progress lives in each query's checkpoint folder, so a restarted
query continues after the last committed micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.cleansing import money
from ..operators.dedup import float_normalized
from .keyed_table import KeyedTable

ROW_KEY = "_row_key"


def arriving_files(spark: SparkSession, landing: str, schema: StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files arriving in ``landing``."""
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(landing)


def drop_repeated_rows(stream: DataFrame) -> DataFrame:
    """Drop rows equal in every column to one seen before, in any earlier
    micro-batch. No watermark bounds this: a re-export may come months
    later, so the state keeps every digest (RocksDB-backed)."""
    digest = F.sha2(F.to_json(F.struct(*[float_normalized(f) for f in stream.schema.fields])), 256)
    return stream.withColumn(ROW_KEY, digest).dropDuplicates([ROW_KEY]).drop(ROW_KEY)


def ingest_transactions(spark: SparkSession, landing: str, schema: StructType, bronze_path: str,
                        checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Append every newly arrived, never-seen row to the bronze table.

    Runs until the files present now are processed (a restart continues
    from ``checkpoint``); the Parquet sink commits each micro-batch once.
    """
    stream = drop_repeated_rows(arriving_files(spark, landing, schema, max_files_per_trigger))
    query = (stream.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint).option("path", bronze_path)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def daily_revenue_updates(stream: DataFrame) -> DataFrame:
    """Revenue and line count per hospital and service day, kept in state."""
    return (stream.where(F.col("ServiceDate").isNotNull())
            .groupBy("source_db", "ServiceDate")
            .agg(F.sum(money("Amount")).cast("decimal(38,2)").alias("revenue"),
                 F.count(F.lit(1)).alias("lines")))


def maintain_daily_revenue(spark: SparkSession, landing: str, schema: StructType,
                           result_path: str, checkpoint: str,
                           max_files_per_trigger: int | None = None) -> KeyedTable:
    """Keep the per-day revenue table current as files arrive; every day a
    micro-batch touches is upserted with its new totals, however late."""
    table = KeyedTable(spark, result_path, ["source_db", "ServiceDate"])
    updates = daily_revenue_updates(arriving_files(spark, landing, schema, max_files_per_trigger))
    query = (updates.writeStream.outputMode("update")
             .foreachBatch(lambda df, batch_id: table.apply(df, batch_id))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return table
