"""Keep intermediate tables on the shared storage that the cluster names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir, run_id


_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once under ``spark.checkpoint.dir`` and return it as read back.

    Later steps then survive lost executors without computing it again. Meanwhile rows reach Python
    in small batches, since texts and sets can be long and each task holds a batch several times.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/table-{run_id()}"
    before = spark.conf.get(_BATCH_BYTES)
    spark.conf.set(_BATCH_BYTES, "2m")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(_BATCH_BYTES, before)
    return spark.read.schema(df.schema).parquet(path)


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, most: int = 20_000) -> DataFrame:
    """``(doc_id, text, <label>)`` of about ``most`` documents with a label, for fitting a model.

    They are chosen by a hash of ``doc_id``. Only the chosen labels, whose number is thereby
    bounded, are sent to all tasks; the documents are not shuffled.
    """
    labels = labels.where(F.col(label).isNotNull()).select("doc_id", label)
    share = most / max(labels.count(), 1)
    chosen = labels.where(F.pmod(F.xxhash64("doc_id", F.lit(label)), F.lit(1 << 20)) < share * (1 << 20))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
