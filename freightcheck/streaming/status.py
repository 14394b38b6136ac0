"""Review decisions applied as they arrive.

The decision log is read as a stream and folded, per (carrier, invoice
number), into the latest valid decision by decision time, ties going to the
higher update id. The fold is a streaming aggregation whose state lives in
the query's checkpoint; ``max_by`` makes it order-free, so late arrivals
never override later-timed decisions and a redelivered update id changes
nothing. Each micro-batch writes the changed keys' latest decisions and the
APPROVEDFORPAYMENT stage of newly approved invoices to batch partitions that
a replay overwrites.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from freightcheck.plans.batch import read_stored, write_partition
from freightcheck.plans.context import AuditPlan
from freightcheck.plans.workflow import APPROVAL_STAGE, STAGES, STATUSES
from freightcheck.session import shared_root
from freightcheck.sources.tables import read_table


DECISION_SCHEMA = StructType([
    StructField("invoice_type", StringType()), StructField("invoice_id", LongType()),
    StructField("status", StringType()), StructField("status_updated_at", TimestampType()),
    StructField("update_id", LongType()), StructField("batch_id", LongType()),
])


def decision_stream(spark: SparkSession, base: str) -> DataFrame:
    schema = read_table(spark, base, "status_updates").schema
    return (spark.readStream.schema(schema).format("parquet")
            .load(f"{base.rstrip('/')}/status_updates.parque[t]"))


def latest_decision_stream(updates: DataFrame) -> DataFrame:
    """Streaming fold of valid decisions into the latest one per invoice key."""
    valid = (updates.withColumn("status", F.upper(F.trim("status")))
             .filter(F.col("status").isin(*STATUSES)))
    return (valid.groupBy("invoice_type", "invoice_id")
            .agg(F.max_by(F.struct("status", "updated_at", "update_id"),
                          F.struct("updated_at", "update_id")).alias("d"))
            .select("invoice_type", "invoice_id", F.col("d.status").alias("status"),
                    F.col("d.updated_at").alias("status_updated_at"), F.col("d.update_id").alias("update_id")))


def _write_changes(register: DataFrame, changes: DataFrame, target: str, batch_id: int) -> None:
    write_partition(changes, target, "decisions", batch_id)
    # What was written is read back, so the stream's aggregation runs once.
    changes = changes.sparkSession.read.schema(changes.schema).parquet(f"{target}/decisions/batch_id={batch_id}")
    approved = (register.join(changes.filter(F.col("status") == "APPROVED"), ["invoice_type", "invoice_id"])
                .select("invoice_path", "invoice_type", "invoice_id",
                        F.lit(len(STAGES) + 1).cast("int").alias("stage_no"), F.lit(APPROVAL_STAGE).alias("stage")))
    write_partition(approved, target, "approval_stages", batch_id)


def current_statuses(spark: SparkSession, register: DataFrame, target: str) -> DataFrame:
    """Register joined with the latest stored decision of each invoice."""
    decisions = read_stored(spark, target, "decisions", DECISION_SCHEMA)
    latest = (decisions.groupBy("invoice_type", "invoice_id")
              .agg(F.max_by(F.struct("status", "status_updated_at"),
                            F.struct("status_updated_at", "update_id")).alias("d"))
              .select("invoice_type", "invoice_id", F.col("d.status").alias("_status"),
                      F.col("d.status_updated_at").alias("status_updated_at")))
    return (register.join(latest, ["invoice_type", "invoice_id"], "left")
            .select("invoice_path", "invoice_type", "invoice_id",
                    F.coalesce("_status", "status").alias("status"), "status_updated_at"))


def run_status_stream(spark: SparkSession, base: str, register: DataFrame, target: str, checkpoint: str) -> None:
    """Apply every decision available now, then stop."""
    query = (latest_decision_stream(decision_stream(spark, base)).writeStream
             .outputMode("update")
             .foreachBatch(lambda df, batch_id: _write_changes(register, df, target, batch_id))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def streamed_statuses(spark: SparkSession, base: str) -> DataFrame:
    """Run a fresh decision stream over ``base`` and return every invoice's status."""
    run = f"{shared_root(spark)}/freightcheck-status-{uuid.uuid4().hex}"
    register = AuditPlan(spark, base, store=True).register
    run_status_stream(spark, base, register, f"{run}/tables", f"{run}/checkpoint")
    return current_statuses(spark, register, f"{run}/tables")
