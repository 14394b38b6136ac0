"""The audit plan over one folder of input tables.

``AuditPlan`` reads the input tables of a folder and exposes every derived
table (extracted lines, rate cards, audits, register, statuses) as a lazily
built DataFrame. Building a report from it composes one logical plan that
Catalyst optimises as a whole: filters and column pruning reach the Parquet
scans, and identical sub-plans share their exchanges.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightcheck.operators import audit, extract, matching, ocr, ratecards, review
from freightcheck.session import new_folder
from freightcheck.sources.tables import read_table

from freightcheck.plans.workflow import (CARRIERS, STATUSES, apply_status_updates, new_uploads,
                                        quarantined_uploads, registered_invoices, stage_log,
                                        with_initial_status)

# States of the dashboards' state list.
STATE_LIST = ("NSW", "VIC", "QLD", "WA", "SA", "TAS", "NT", "ACT")

DEFAULT_VENDOR = "RETAILER"


class AuditPlan:
    """Every derived audit table over the input tables under ``base``.

    With ``store``, shared tables are written to the shared folder as soon as a
    report asks for them. Reports that build on many of them then have a small
    plan, which Spark's driver can hold whatever the reports refer to.
    """

    def __init__(self, spark: SparkSession, base: str, vendor: str = DEFAULT_VENDOR,
                 parcel_state: str = "NSW", inputs: dict[str, DataFrame] | None = None, store: bool = False):
        self.spark = spark
        self.base = base
        self.vendor = vendor
        self.parcel_state = parcel_state
        self.inputs = dict(inputs or {})
        self.store = store
        self._kept: list[DataFrame] = []

    def table(self, name: str) -> DataFrame:
        """Input table ``name``: a caller-given frame, else the stored table."""
        if name in self.inputs:
            return self.inputs[name]
        return read_table(self.spark, self.base, name)

    def keep(self, df: DataFrame) -> DataFrame:
        """Share a table that many reports build on.

        The table is persisted (memory, then disk): a report's plan then
        refers to it instead of repeating its derivation, and it is computed
        once per session. Its lineage stays intact, so a lost executor's
        blocks are recomputed. A plan that stores its tables writes it out and
        reads it back instead.
        """
        if self.store:
            path = new_folder(self.spark, "table")
            df.write.parquet(path)
            return self.spark.read.schema(df.schema).parquet(path)
        kept = df.persist(StorageLevel.MEMORY_AND_DISK)
        self._kept.append(kept)
        return kept

    def share(self, df: DataFrame) -> DataFrame:
        """Keep an extracted table that audits, register and quarantine build on, if this plan stores its tables.

        Otherwise it stays part of the plan of each report, which then reads only what it needs.
        """
        return self.keep(df) if self.store else df

    def release(self) -> None:
        """Drop the persisted tables of this plan once its results are stored."""
        for df in self._kept:
            df.unpersist()
        self._kept.clear()

    # ----- inputs ---------------------------------------------------------
    @cached_property
    def sheet_rows(self) -> DataFrame:
        return self.table("sheet_rows")

    @cached_property
    def ocr_pages(self) -> DataFrame:
        return self.table("ocr_pages")

    @cached_property
    def cards(self) -> DataFrame:
        return self.table("rate_card_sheets")

    @cached_property
    def landing_files(self) -> DataFrame:
        return self.table("landing_files")

    @cached_property
    def status_updates(self) -> DataFrame:
        return self.table("status_updates")

    # ----- extraction -----------------------------------------------------
    @cached_property
    def cold_chain_headers(self) -> DataFrame:
        return self.share(extract.cold_chain_header(self.sheet_rows))

    @cached_property
    def sales_lines(self) -> DataFrame:
        return extract.sales_lines(self.sheet_rows)

    @cached_property
    def consignment_lines(self) -> DataFrame:
        return self.share(extract.consignment_lines(self.sheet_rows))

    @cached_property
    def parcel_lines(self) -> DataFrame:
        return self.share(extract.parcel_lines(self.sheet_rows, self.parcel_state))

    @cached_property
    def parcel_headers(self) -> DataFrame:
        return self.share(extract.parcel_header(self.parcel_lines))

    @cached_property
    def order_report(self) -> DataFrame:
        # Order reports are reference data: always every stored report.
        return extract.order_report(self.table("reference_sheet_rows")
                                    if "reference_sheet_rows" in self.inputs else self.sheet_rows)

    @cached_property
    def ocr_blocks(self) -> DataFrame:
        return ocr.blocks_table(self.ocr_pages)

    @cached_property
    def ocr_table_cells(self) -> DataFrame:
        return self.share(ocr.table_cells(self.ocr_pages, self.ocr_blocks))

    @cached_property
    def ocr_key_values(self) -> DataFrame:
        return ocr.key_values(self.ocr_pages, self.ocr_blocks)

    @cached_property
    def linehaul_lines(self) -> DataFrame:
        return ocr.linehaul_lines(self.ocr_table_cells)

    @cached_property
    def linehaul_typed(self) -> DataFrame:
        return ocr.typed_linehaul(self.linehaul_lines)

    @cached_property
    def linehaul_headers(self) -> DataFrame:
        return self.share(ocr.linehaul_header(self.ocr_key_values))

    # ----- reference data -------------------------------------------------
    @cached_property
    def store_card(self) -> DataFrame:
        return ratecards.store_rate_card(self.cards)

    @cached_property
    def linehaul_card(self) -> DataFrame:
        return ratecards.linehaul_rate_card(self.cards)

    @cached_property
    def area_ranges(self) -> DataFrame:
        return ratecards.postcode_area_ranges(self.cards)

    @cached_property
    def zone_matrix(self) -> DataFrame:
        return ratecards.parcel_zone_matrix(self.cards)

    @cached_property
    def parcel_rates(self) -> DataFrame:
        return ratecards.parcel_rate_rows(self.cards)

    @cached_property
    def order_lookup(self) -> DataFrame:
        return matching.transfer_order_lookup(self.table("transfer_orders"), self.table("depots"),
                                              self.table("stores"))

    # ----- audits ---------------------------------------------------------
    @cached_property
    def sales(self) -> DataFrame:
        return self.keep(audit.audit_sales(self.sales_lines, self.cold_chain_headers, self.order_lookup))

    @cached_property
    def consignments(self) -> DataFrame:
        return self.keep(audit.audit_consignments(self.consignment_lines, self.cold_chain_headers,
                                                  self.store_card, self.order_lookup))

    @cached_property
    def linehaul(self) -> DataFrame:
        return self.keep(audit.audit_linehaul(self.linehaul_typed, self.linehaul_headers, self.linehaul_card,
                                              self.order_lookup))

    @cached_property
    def parcels(self) -> DataFrame:
        return self.keep(audit.audit_parcels(self.parcel_lines, self.area_ranges, self.zone_matrix,
                                             self.parcel_rates, self.order_report))

    @cached_property
    def review_flags(self) -> DataFrame:
        return self.keep(review.review_flags(self.sales, self.consignments, self.linehaul, self.parcels))

    # ----- workflow -------------------------------------------------------
    @cached_property
    def accepted_uploads(self) -> DataFrame:
        return new_uploads(self.landing_files)

    @cached_property
    def headers(self) -> DataFrame:
        """Header of every invoice document, tagged with its carrier."""
        cols = ["path", "invoice_id", "total"]
        return (self.cold_chain_headers.select(*cols).withColumn("invoice_type", F.lit("COLDCHAIN"))
                .unionByName(self.linehaul_headers.select(*cols).withColumn("invoice_type", F.lit("LINEHAUL")))
                .unionByName(self.parcel_headers.select(*cols).withColumn("invoice_type", F.lit("PARCEL"))))

    @cached_property
    def registered(self) -> DataFrame:
        """The registered invoices without their status, for reports that need no audit to know them.

        It isn't persisted, so a report on one carrier reads only that carrier's documents. A plan
        that stores its tables serves reports on all of them, and stores it too.
        """
        return self.share(registered_invoices(self.accepted_uploads, self.headers, self.vendor))

    @cached_property
    def register(self) -> DataFrame:
        return self.keep(with_initial_status(self.registered, self.review_flags))

    @cached_property
    def quarantine(self) -> DataFrame:
        return quarantined_uploads(self.accepted_uploads, self.headers, ocr.charge_tables(self.ocr_table_cells))

    @cached_property
    def current_status(self) -> DataFrame:
        return self.keep(apply_status_updates(self.register, self.status_updates))

    @cached_property
    def stage_log(self) -> DataFrame:
        # Only a decision can approve an invoice, so its initial status, which needs every audit, doesn't matter.
        undecided = self.registered.withColumn("status", F.lit("PENDING"))
        return stage_log(apply_status_updates(undecided, self.status_updates))
