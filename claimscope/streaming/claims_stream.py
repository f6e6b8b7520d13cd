"""Running per-provider claim totals over the claim tables read as streams.

Both claim folders are read with Structured Streaming under their declared
schemas.  A claim delivered again (an exact copy, however late) is counted once:
``dropDuplicates("ClaimID")`` keeps the seen ClaimIDs in the state store, which
is partitioned by ClaimID across the shuffle partitions, so no task holds the
state of a hot provider.  The per-provider totals are a streaming aggregate;
each micro-batch writes the complete provider table with an overwrite, which is
idempotent when a batch is replayed after a lost executor.

Progress (offsets and state) lives in a checkpoint folder; running the job
again on the same folder processes only new files and never counts a claim
twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.session import table_path, work_dir
from claimscope.sources.tables import INPATIENT_SCHEMA, OUTPATIENT_SCHEMA

STREAM_COLUMNS = ["ClaimID", "Provider", "InscClaimAmtReimbursed", "ClaimStartDt"]
#: Size of the new files of a table that one batch takes. Every batch opens and stores the state of all partitions, however few its rows.
BATCH_BYTES = 1 << 30


def claim_stream(spark: SparkSession, base_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Both claim tables as one stream of (ClaimID, Provider, amount, start, admitted).

    Each table may be one parquet file or a folder of them; the trailing glob
    lets the file source list either (a bare file path is not a valid stream root).
    A batch takes ``BATCH_BYTES`` of each table, or ``files_per_batch`` files if given.
    """
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)

    def one(name, schema, admitted):
        return (
            spark.readStream.schema(schema)
            .option(*limit)
            .parquet(table_path(base_dir, name) + "*")
            .select(*STREAM_COLUMNS, F.lit(admitted).cast("int").alias("admitted"))
        )

    return one("inpatient_claims", INPATIENT_SCHEMA, 1).unionByName(one("outpatient_claims", OUTPATIENT_SCHEMA, 0))


def provider_running_totals(claims: DataFrame) -> DataFrame:
    """Per-provider totals over distinct ClaimIDs of a (streaming or batch) claim frame."""
    return (
        claims.dropDuplicates(["ClaimID"])
        .groupBy("Provider")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("claims"),
            F.sum("admitted").cast("bigint").alias("ip_claims"),
            F.sum("InscClaimAmtReimbursed").cast("bigint").alias("reimb"),
            F.max("ClaimStartDt").alias("last_start"),
        )
    )


# State store that keeps the seen ClaimIDs on local disk instead of executor memory.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


def use_disk_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session names a store other than the in-memory default.

    The de-duplication state holds every ClaimID seen so far, which outgrows
    executor memory on a large claim history.  A query records its state store
    in its checkpoint, so the choice only applies to new checkpoints.
    """
    current = spark.conf.get(STATE_PROVIDER_KEY, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_PROVIDER)


def run_totals_stream(
    spark: SparkSession, base_dir: str, out_dir: str, checkpoint_dir: str, files_per_batch: int | None = None
) -> None:
    """Process every claim file not yet seen under ``checkpoint_dir`` and rewrite ``out_dir``."""
    use_disk_state(spark)
    totals = provider_running_totals(claim_stream(spark, base_dir, files_per_batch))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_dir)

    query = (
        totals.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def claims_streaming(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    """Stream both claim tables to the end and return the final per-provider totals."""
    work = work or work_dir(spark, "claims_stream")
    out_dir, ckpt = f"{work}/totals", f"{work}/checkpoint"
    run_totals_stream(spark, base_dir, out_dir, ckpt)
    return spark.read.parquet(out_dir).select("Provider", "claims", "ip_claims", "reimb", "last_start")
