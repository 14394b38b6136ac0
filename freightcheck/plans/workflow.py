"""Invoice workflow: upload intake, register, review decisions and stage log.

The register and the stage log are derived from append-only inputs (the
upload log and the log of review decisions), so replays and restarts give
the same rows. "Latest" and "first" choices are ``min_by`` / ``max_by``
aggregations, which combine map-side, rather than windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightcheck.functions.cells import MONEY

CARRIERS = ("LINEHAUL", "PARCEL", "COLDCHAIN")
STATUSES = ("PENDING", "PERMISSION", "APPROVED", "REJECTED")
STAGES = ("EXTRACTED", "SUPPLIERMATCH", "RATECARDMATCH", "ORDERMATCH", "READY")
APPROVAL_STAGE = "APPROVEDFORPAYMENT"


def new_uploads(landing: DataFrame) -> DataFrame:
    """The first upload of each path, by upload time then upload id.

    Later uploads under a name already seen are duplicates; content and
    size are not compared.
    """
    first = F.min_by(F.struct("upload_id", "path", "invoice_type", "uploaded_at", "n_bytes"),
                     F.struct("uploaded_at", "upload_id"))
    return landing.groupBy("path").agg(first.alias("u")).select("u.*")


def invoice_documents(accepted: DataFrame) -> DataFrame:
    """Where the stored original of each accepted upload lives, with its media type.

    The object key is the path itself; the extension is the text after its
    last '.'.
    """
    extension = F.when(F.col("path").contains("."), F.substring_index("path", ".", -1)).otherwise(F.lit(""))
    return accepted.select("path", "upload_id", "n_bytes", extension.alias("extension"),
                           F.concat(F.lit("application/"), extension).alias("content_type"))


def registered_invoices(accepted: DataFrame, headers: DataFrame, vendor: str) -> DataFrame:
    """One row per accepted invoice upload with a readable header, without a status.

    Only the three carrier codes are accepted; the header must come from the
    same carrier's extraction of the same path and carry an invoice number.
    """
    known = accepted.filter(F.col("invoice_type").isin(*CARRIERS))
    heads = headers.filter(F.col("invoice_id").isNotNull())
    return (known.join(heads, ["path", "invoice_type"])
            .select(F.col("path").alias("invoice_path"), "invoice_type", "invoice_id",
                    F.col("total").cast(MONEY).alias("total"), "uploaded_at", F.lit(vendor).alias("vendor")))


def with_initial_status(registered: DataFrame, flags: DataFrame) -> DataFrame:
    """The register: invoices any of whose lines need review start in ``PERMISSION``."""
    flagged = flags.select(F.col("path").alias("invoice_path"), "needs_review")
    return (registered.join(flagged, "invoice_path", "left")
            .select(*registered.columns,
                    F.when(F.coalesce("needs_review", F.lit(False)), F.lit("PERMISSION"))
                    .otherwise(F.lit("PENDING")).alias("status")))


def quarantined_uploads(accepted: DataFrame, headers: DataFrame, charge_tables: DataFrame) -> DataFrame:
    """Accepted uploads that cannot be registered or checked, with the reason.

    ``charge_tables`` lists the linehaul paths whose charge table was found. An
    invoice without one stays registered, but none of its lines was checked.
    """
    heads = headers.select("path", "invoice_type", F.col("invoice_id").alias("_id"))
    found = charge_tables.select("path", F.lit(True).alias("_table"))
    joined = accepted.join(heads, ["path", "invoice_type"], "left").join(found, "path", "left")
    reason = (F.when(~F.col("invoice_type").isin(*CARRIERS), F.lit("UNKNOWN_CARRIER"))
              .when(F.col("_id").isNull(), F.lit("NO_READABLE_HEADER"))
              .when((F.col("invoice_type") == "LINEHAUL") & F.col("_table").isNull(), F.lit("NO_CHARGE_TABLE")))
    return joined.withColumn("reason", reason).filter(F.col("reason").isNotNull()).drop("_id", "_table")


def valid_updates(updates: DataFrame) -> DataFrame:
    """Review decisions once per update id, with a known, normalised status."""
    return (updates.dropDuplicates(["update_id"])
            .withColumn("status", F.upper(F.trim("status")))
            .filter(F.col("status").isin(*STATUSES)))


def latest_decisions(updates: DataFrame) -> DataFrame:
    """The latest valid decision per (carrier, invoice number); ties go to the higher id."""
    latest = F.max_by(F.struct("status", "updated_at"), F.struct("updated_at", "update_id"))
    return (valid_updates(updates)
            .groupBy("invoice_type", "invoice_id")
            .agg(latest.alias("d"))
            .select("invoice_type", "invoice_id", F.col("d.status").alias("_status"),
                    F.col("d.updated_at").alias("status_updated_at")))


def apply_status_updates(register: DataFrame, updates: DataFrame) -> DataFrame:
    """Each registered invoice's current status after its latest decision.

    Decisions for unknown invoices change nothing; any transition is allowed.
    """
    return (register.join(latest_decisions(updates), ["invoice_type", "invoice_id"], "left")
            .select("invoice_path", "invoice_type", "invoice_id",
                    F.coalesce("_status", "status").alias("status"), "status_updated_at"))


def status_history(register: DataFrame, updates: DataFrame) -> DataFrame:
    """The statuses each registered invoice went through, as periods with who opened them.

    An invoice starts with the status in the register. Its valid decisions
    follow by time, then by update id; one that repeats the current status opens
    no period. ``valid_from`` is NULL for the first period and ``valid_to`` for
    the last. Invoices that share carrier and number share their decisions.
    """
    keys = ["invoice_path", "invoice_type", "invoice_id"]
    first = register.select(*keys, "status", F.lit(None).cast("timestamp").alias("valid_from"),
                            F.lit(None).cast("string").alias("changed_by"), F.lit(None).cast("long").alias("update_id"))
    later = register.select(*keys).join(
        valid_updates(updates).select("invoice_type", "invoice_id", "status", F.col("updated_at").alias("valid_from"),
                                      F.col("updated_by").alias("changed_by"), "update_id"), ["invoice_type", "invoice_id"])
    own = Window.partitionBy("invoice_path")
    by_time = own.orderBy(F.col("update_id").isNotNull(), "valid_from", "update_id")
    opened = (first.unionByName(later).withColumn("before", F.lag("status").over(by_time))
              .where(F.col("before").isNull() | (F.col("before") != F.col("status"))))
    return opened.select(*keys, F.row_number().over(by_time).alias("period_no"), "status", "valid_from",
                         F.lead("valid_from").over(by_time).alias("valid_to"), "changed_by")


def unmatched_updates(register: DataFrame, updates: DataFrame) -> DataFrame:
    """Decisions that name no registered invoice, reported for follow-up."""
    keys = register.select("invoice_type", "invoice_id").distinct()
    return updates.dropDuplicates(["update_id"]).join(keys, ["invoice_type", "invoice_id"], "left_anti")


def stage_log(current: DataFrame) -> DataFrame:
    """Stages reached by each registered invoice, plus approval where its current status is approved."""
    stages = F.array(*[F.struct(F.lit(i + 1).alias("stage_no"), F.lit(s).alias("stage"))
                       for i, s in enumerate(STAGES)])
    approved = F.array(F.struct(F.lit(len(STAGES) + 1).alias("stage_no"), F.lit(APPROVAL_STAGE).alias("stage")))
    return (current
            .select("invoice_path", "invoice_type", "invoice_id",
                    F.explode(F.when(F.col("status") == "APPROVED", F.concat(stages, approved))
                              .otherwise(stages)).alias("s"))
            .select("invoice_path", "invoice_type", "invoice_id",
                    F.col("s.stage_no").cast("int").alias("stage_no"), F.col("s.stage").alias("stage")))


def stage_lookup(log: DataFrame, invoice_type: str | None = None, invoice_id: int | None = None) -> DataFrame:
    """Distinct stages reached per (carrier, invoice number), optionally for one invoice."""
    out = log.select("invoice_type", "invoice_id", "stage")
    if invoice_type is not None:
        out = out.filter(F.col("invoice_type") == invoice_type)
    if invoice_id is not None:
        out = out.filter(F.col("invoice_id") == invoice_id)
    return out.distinct()
