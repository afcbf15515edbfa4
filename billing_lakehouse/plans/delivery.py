"""Check a full delivery for lost records before it replaces the warehouse."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.conform import union_by_name
from ..sinks.warehouse import Warehouse
from .pipeline import run_layers
from .silver import PATIENT_ALIASES

#: The bronze tables whose records are looked for again, and the columns that may hold a record's id.
CHECKED_IDS = {"patients": PATIENT_ALIASES["patientid"], "encounters": ("EncounterID",), "transactions": ("TransactionID",),
               "claims": ("ClaimID",)}


def _ids(df: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """The hospital and record id of each row; rows that lack one of them are left out."""
    record = F.coalesce(*[F.col(n) for n in names if n in df.columns])
    return df.select("source_db", record.alias("id")).where("source_db IS NOT NULL AND id IS NOT NULL")


def lost_records(earlier: dict[str, DataFrame], delivery: dict[str, DataFrame]) -> DataFrame:
    """``(source_db, table_name, earlier_ids, missing_ids)``: how many earlier records were not delivered again.

    The ids of both deliveries are grouped together, so each is shuffled once and none is sorted.
    """
    def compared(table: str) -> DataFrame:
        sides = [_ids(tables[table], CHECKED_IDS[table]).withColumn("again", F.lit(again))
                 for tables, again in ((earlier, False), (delivery, True))]
        records = sides[0].unionByName(sides[1]).groupBy("source_db", "id").agg(
            F.max(~F.col("again")).alias("before"), F.max("again").alias("again"))
        return (records.where("before").groupBy("source_db")
                .agg(F.count("*").alias("earlier_ids"), F.count_if(~F.col("again")).alias("missing_ids"))
                .select("source_db", F.lit(table).alias("table_name"), "earlier_ids", "missing_ids"))
    return reduce(DataFrame.unionByName, map(compared, CHECKED_IDS))


def publish_delivery(warehouse: Warehouse, delivery: dict[str, DataFrame], most_lost_percent: int = 5) -> DataFrame:
    """Publish a delivery in every layer, except for hospitals that lost records; they keep their earlier data.

    ``delivery`` are bronze tables that hold all data anew. A hospital is held if more than ``most_lost_percent``
    of its earlier ids are missing in any checked table. Its earlier bronze rows then take the place of its
    delivered ones before the layers are built, and all tables become visible together. Returns one row per
    hospital and checked table: ``source_db``, ``table_name``, ``earlier_ids``, ``missing_ids``, ``held`` and
    ``published_rows``.
    """
    spark = warehouse.spark
    earlier = {name: warehouse.read(name, "bronze") for name in delivery}
    # One row per hospital and checked table.
    losses = {(r.source_db, r.table_name): (r.earlier_ids, r.missing_ids) for r in lost_records(earlier, delivery).collect()}
    held = sorted({hospital for (hospital, _), (before, missing) in losses.items() if missing * 100 > most_lost_percent * before})

    def of_held(df: DataFrame) -> Column:
        return F.coalesce(df["source_db"].isin(held), F.lit(False))

    accepted = {name: union_by_name([df.where(~of_held(df)), earlier[name].where(of_held(earlier[name]))])
                if held and "source_db" in df.columns else df for name, df in delivery.items()}
    run_layers(spark, accepted, warehouse)
    published = {(r.source_db, table): r.rows for table in CHECKED_IDS for r in
                 warehouse.read(table, "bronze").where("source_db IS NOT NULL").groupBy("source_db").agg(F.count("*").alias("rows")).collect()}
    hospitals = sorted({hospital for hospital, _ in (*losses, *published)})
    return spark.createDataFrame(
        [(h, t, *losses.get((h, t), (0, 0)), h in held, published.get((h, t), 0)) for h in hospitals for t in CHECKED_IDS],
        "source_db string, table_name string, earlier_ids bigint, missing_ids bigint, held boolean, published_rows bigint")
