"""Named audit jobs over a folder of input tables.

Each job takes a session and the folder holding the input tables and
returns a DataFrame; nothing is collected. Reports that build on several
audits store these first. Jobs are thin: they pick the
derived table they answer with from ``AuditPlan`` and apply the report or
dashboard operator to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightcheck.operators import audit, ocr
from freightcheck.plans import (accruals, card_checks, claims, dashboards, fair_prices, insights, journal, line_store,
                                order_repair, overlaps, payments, reports, savings, workflow)
from freightcheck.plans.context import AuditPlan, CARRIERS, DEFAULT_VENDOR, STATE_LIST, STATUSES
from freightcheck.session import new_folder

# Carrier order of the status count report.
STATUS_COUNT_CARRIERS = ("COLDCHAIN", "LINEHAUL", "PARCEL")


# The plan of the latest job per session. A new job releases the tables the
# previous one persisted, so a session running many jobs in turn holds only
# one job's shared tables; a result read after a later job has been built is
# recomputed, never wrong.
_LATEST: dict[int, AuditPlan] = {}


def _release_previous(spark: SparkSession) -> None:
    previous = _LATEST.pop(id(spark), None)
    if previous is not None:
        previous.release()


def _plan(spark: SparkSession, base: str, store: bool = False) -> AuditPlan:
    _release_previous(spark)
    plan = AuditPlan(spark, base, store=store)
    _LATEST[id(spark)] = plan
    return plan


# ----- extraction ------------------------------------------------------------
def cold_chain_invoice_header(spark: SparkSession, base: str) -> DataFrame:
    """Invoice number and stated (sales-only) total of each cold-chain workbook."""
    return _plan(spark, base).cold_chain_headers


def sales_line_extract(spark: SparkSession, base: str) -> DataFrame:
    """Typed sales lines of every cold-chain workbook."""
    return _plan(spark, base).sales_lines


def consignment_line_extract(spark: SparkSession, base: str) -> DataFrame:
    """Consignment records with base and fuel charges of their last charge row."""
    return _plan(spark, base).consignment_lines


def parcel_line_extract(spark: SparkSession, base: str) -> DataFrame:
    """Typed parcel lines inside NSW with a positive billed weight."""
    return _plan(spark, base).parcel_lines


def parcel_invoice_header(spark: SparkSession, base: str) -> DataFrame:
    """Invoice number and kept-line total of each parcel workbook."""
    return _plan(spark, base).parcel_headers


def order_report_extract(spark: SparkSession, base: str) -> DataFrame:
    """Data rows of every parcel order report."""
    return _plan(spark, base).order_report


def ocr_table_cells(spark: SparkSession, base: str) -> DataFrame:
    """Rows of cell text of every table on every OCR page."""
    return _plan(spark, base).ocr_table_cells


def ocr_key_values(spark: SparkSession, base: str) -> DataFrame:
    """Ordered form fields of every OCR page."""
    return _plan(spark, base).ocr_key_values


def linehaul_line_extract(spark: SparkSession, base: str) -> DataFrame:
    """Charge lines of every linehaul invoice as stored text."""
    return _plan(spark, base).linehaul_lines


def linehaul_line_clean(spark: SparkSession, base: str) -> DataFrame:
    """Typed linehaul lines with readability flags, postcode and order key."""
    return ocr.clean_linehaul(_plan(spark, base).linehaul_lines)


def linehaul_invoice_header(spark: SparkSession, base: str) -> DataFrame:
    """Header fields of every linehaul invoice from its OCR form fields."""
    return _plan(spark, base).linehaul_headers


# ----- rate cards and orders -------------------------------------------------
def store_rate_card_load(spark: SparkSession, base: str) -> DataFrame:
    return _plan(spark, base).store_card


def linehaul_rate_card_load(spark: SparkSession, base: str) -> DataFrame:
    return _plan(spark, base).linehaul_card


def postcode_area_ranges(spark: SparkSession, base: str) -> DataFrame:
    return _plan(spark, base).area_ranges


def parcel_zone_matrix(spark: SparkSession, base: str) -> DataFrame:
    return _plan(spark, base).zone_matrix


def parcel_rate_rows(spark: SparkSession, base: str) -> DataFrame:
    return _plan(spark, base).parcel_rates


def transfer_order_lookup(spark: SparkSession, base: str) -> DataFrame:
    return _plan(spark, base).order_lookup


# ----- audits and flags ------------------------------------------------------
def sales_invoice_audit(spark: SparkSession, base: str) -> DataFrame:
    return _plan(spark, base).sales


def consignment_invoice_audit(spark: SparkSession, base: str) -> DataFrame:
    return _plan(spark, base).consignments


def linehaul_invoice_audit(spark: SparkSession, base: str) -> DataFrame:
    return _plan(spark, base).linehaul


def parcel_invoice_audit(spark: SparkSession, base: str) -> DataFrame:
    return _plan(spark, base).parcels


def invoice_review_flags(spark: SparkSession, base: str) -> DataFrame:
    return _plan(spark, base).review_flags


# ----- workflow --------------------------------------------------------------
def new_upload_filter(spark: SparkSession, base: str) -> DataFrame:
    return _plan(spark, base).accepted_uploads


def invoice_document_lookup(spark: SparkSession, base: str) -> DataFrame:
    return workflow.invoice_documents(_plan(spark, base).accepted_uploads)


def invoice_register(spark: SparkSession, base: str) -> DataFrame:
    return _plan(spark, base).register


def invoice_status_apply(spark: SparkSession, base: str) -> DataFrame:
    return _plan(spark, base, store=True).current_status


def upload_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Accepted uploads that cannot be registered: unknown carrier code or no readable header.

    Linehaul invoices whose charge table was not found are listed too.
    """
    return _plan(spark, base).quarantine


def unknown_invoice_decisions(spark: SparkSession, base: str) -> DataFrame:
    """Review decisions naming no registered invoice, for follow-up."""
    p = _plan(spark, base)
    return workflow.unmatched_updates(p.registered, p.status_updates)


def invoice_stage_log(spark: SparkSession, base: str) -> DataFrame:
    return _plan(spark, base).stage_log


def invoice_stage_lookup(spark: SparkSession, base: str) -> DataFrame:
    return workflow.stage_lookup(_plan(spark, base).stage_log)


def incremental_invoice_intake(spark: SparkSession, base: str) -> DataFrame:
    """Register built by streaming the upload log through intake, audit and storage."""
    from freightcheck.streaming.intake import incremental_register
    _release_previous(spark)
    return incremental_register(spark, base, DEFAULT_VENDOR)


def status_update_stream(spark: SparkSession, base: str) -> DataFrame:
    """Current statuses built by streaming the review decisions."""
    from freightcheck.streaming.status import streamed_statuses
    _release_previous(spark)
    return streamed_statuses(spark, base)


def invoice_status_history(spark: SparkSession, base: str) -> DataFrame:
    """Every status that an invoice had, from when to when, and who changed it."""
    p = _plan(spark, base, store=True)
    return workflow.status_history(p.register, p.status_updates)


def audited_line_store(spark: SparkSession, base: str) -> DataFrame:
    """All audited lines of registered invoices, as read back from a new line store."""
    target = new_folder(spark, "lines")
    line_store.store_lines(_plan(spark, base, store=True), target, 0)
    return line_store.stored_lines(spark, target)


def payment_run(spark: SparkSession, base: str) -> DataFrame:
    """What a first payment run over all approved invoices releases, and what it holds and why."""
    target = new_folder(spark, "payments")
    payments.release_payments(payments.decisions_of(_plan(spark, base, store=True)), target, 0)
    return payments.run_decisions(spark, target, 0)


def freight_cost_journal(spark: SparkSession, base: str) -> DataFrame:
    """Ledger entries of the invoices that a first payment run releases: their billed cost by receiving store."""
    p = _plan(spark, base, store=True)
    target = new_folder(spark, "journal")
    payments.release_payments(payments.decisions_of(p), target, 0)
    released = payments.run_decisions(spark, target, 0).where("released")
    lines = line_store.every_line(p.sales, p.consignments, p.linehaul, p.parcels, p.linehaul_headers)
    journal.post_entries(journal.journal_entries(released, lines, p.order_lookup), target, 0)
    return journal.posted_entries(spark, target)


# ----- invoice reports -------------------------------------------------------
def sales_line_report(spark: SparkSession, base: str) -> DataFrame:
    return reports.sales_line_report(_plan(spark, base).sales)


def consignment_line_report(spark: SparkSession, base: str) -> DataFrame:
    return reports.consignment_line_report(_plan(spark, base).consignments)


def linehaul_line_report(spark: SparkSession, base: str) -> DataFrame:
    return reports.linehaul_line_report(_plan(spark, base).linehaul)


def parcel_line_report(spark: SparkSession, base: str) -> DataFrame:
    return reports.parcel_line_report(_plan(spark, base).parcels, STATE_LIST)


def _summaries(p: AuditPlan) -> dict[str, DataFrame]:
    return {
        "SALES": reports.variance_summary(p.register, p.sales, "COLDCHAIN", reports.sales_rule()),
        "CONSIGNMENT": reports.variance_summary(p.register, p.consignments, "COLDCHAIN",
                                                reports.consignment_rule()),
        "LINEHAUL": reports.variance_summary(p.register, p.linehaul, "LINEHAUL", reports.linehaul_rule()),
        "PARCEL": reports.variance_summary(p.register, p.parcels, "PARCEL", reports.parcel_rule()),
    }


def sales_variance(spark: SparkSession, base: str) -> DataFrame:
    p = _plan(spark, base)
    return reports.variance_summary(p.registered, p.sales, "COLDCHAIN", reports.sales_rule())


def consignment_variance(spark: SparkSession, base: str) -> DataFrame:
    p = _plan(spark, base)
    return reports.variance_summary(p.registered, p.consignments, "COLDCHAIN", reports.consignment_rule())


def linehaul_variance(spark: SparkSession, base: str) -> DataFrame:
    p = _plan(spark, base)
    return reports.variance_summary(p.registered, p.linehaul, "LINEHAUL", reports.linehaul_rule())


def parcel_variance(spark: SparkSession, base: str) -> DataFrame:
    p = _plan(spark, base)
    return reports.variance_summary(p.registered, p.parcels, "PARCEL", reports.parcel_rule())


def invoices_received(spark: SparkSession, base: str) -> DataFrame:
    p = _plan(spark, base, store=True)
    return reports.invoices_received(p.register, p.current_status)


def invoice_status_counts(spark: SparkSession, base: str) -> DataFrame:
    return reports.invoice_status_counts(_plan(spark, base, store=True).current_status, STATUS_COUNT_CARRIERS, STATUSES)


# ----- dashboards ------------------------------------------------------------
def _lines(p: AuditPlan, with_sales: bool = False) -> DataFrame:
    return dashboards.eligible_lines(p.sales if with_sales else None, p.consignments, p.linehaul, p.parcels)


def invoices_processed(spark: SparkSession, base: str) -> DataFrame:
    return dashboards.invoices_processed(_plan(spark, base).registered, CARRIERS)


def variances_found(spark: SparkSession, base: str) -> DataFrame:
    return dashboards.variances_found(_lines(_plan(spark, base)), CARRIERS)


def pallet_price_comparison(spark: SparkSession, base: str) -> DataFrame:
    p = _plan(spark, base)
    return dashboards.pallet_price_comparison(p.consignments, p.linehaul)


def lane_spend(spark: SparkSession, base: str) -> DataFrame:
    return dashboards.lane_spend(_lines(_plan(spark, base)), CARRIERS, STATE_LIST)


def lane_spend_rollup(spark: SparkSession, base: str) -> DataFrame:
    return dashboards.lane_spend_rollup(_lines(_plan(spark, base)), STATE_LIST)


def carton_price_by_zone(spark: SparkSession, base: str) -> DataFrame:
    return dashboards.carton_price_by_zone(_plan(spark, base).consignments, STATE_LIST)


def pallet_price_by_zone(spark: SparkSession, base: str) -> DataFrame:
    return dashboards.pallet_price_by_zone(_plan(spark, base).consignments, STATE_LIST)


def consignment_daily_cost(spark: SparkSession, base: str) -> DataFrame:
    return dashboards.consignment_daily_cost(_plan(spark, base).consignments, STATE_LIST)


def linehaul_cost_by_state(spark: SparkSession, base: str) -> DataFrame:
    return dashboards.linehaul_cost_by_state(_plan(spark, base).linehaul, STATE_LIST)


def parcel_daily_cost(spark: SparkSession, base: str) -> DataFrame:
    return dashboards.parcel_daily_cost(_plan(spark, base).parcels, STATE_LIST)


# ----- follow-up reports -----------------------------------------------------
def carrier_variance_overview(spark: SparkSession, base: str) -> DataFrame:
    p = _plan(spark, base, store=True)
    return insights.carrier_variance_overview(_summaries(p), p.review_flags, p.current_status)


def review_queue(spark: SparkSession, base: str) -> DataFrame:
    p = _plan(spark, base, store=True)
    overview = insights.carrier_variance_overview(_summaries(p), p.review_flags, p.current_status)
    return insights.review_queue(p.register, p.current_status, p.review_flags, overview)


def invoice_total_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    p = _plan(spark, base, store=True)
    return insights.invoice_total_reconciliation(p.registered, p.sales, p.linehaul, p.parcels)


def carrier_credit_lines(spark: SparkSession, base: str) -> DataFrame:
    """Linehaul lines billed with a minus sign: credits that would be paid as charges."""
    p = _plan(spark, base)
    return insights.credit_lines(p.linehaul_lines, p.linehaul_headers)


def duplicate_billed_orders(spark: SparkSession, base: str) -> DataFrame:
    p = _plan(spark, base)
    return insights.duplicate_billed_orders(insights.order_keyed_lines(p.sales, p.consignments, p.linehaul))


def unbilled_transfer_orders(spark: SparkSession, base: str) -> DataFrame:
    p = _plan(spark, base, store=True)
    keyed = insights.order_keyed_lines(p.sales, p.consignments, p.linehaul)
    return insights.unbilled_transfer_orders(p.table("transfer_orders"), keyed)


def duplicate_billed_articles(spark: SparkSession, base: str) -> DataFrame:
    return insights.duplicate_billed_articles(_plan(spark, base).parcel_lines)


def store_overcharge_top20(spark: SparkSession, base: str) -> DataFrame:
    p = _plan(spark, base)
    return insights.store_overcharge_top(p.consignments, p.linehaul, p.order_lookup, top=20)


def monthly_carrier_spend(spark: SparkSession, base: str) -> DataFrame:
    p = _plan(spark, base, store=True)
    dated = p.linehaul_headers.select("path", F.col("invoice_date").alias("_inv_date"))
    lines = _lines(p, with_sales=True)
    # Linehaul lines take the date of their invoice; the others have their own.
    linehaul = (lines.where("kind = 'LINEHAUL'").join(dated, "path", "left")
                .withColumn("line_date", F.col("_inv_date")).drop("_inv_date"))
    return insights.monthly_spend(lines.where("kind <> 'LINEHAUL'").unionByName(linehaul))


def line_gap_percentiles(spark: SparkSession, base: str) -> DataFrame:
    return insights.line_gap_percentiles(_lines(_plan(spark, base, store=True), with_sales=True))


def carrier_claims(spark: SparkSession, base: str) -> DataFrame:
    """Lines to reclaim money for from the carriers, with the amount and the reason."""
    return claims.claims_of(_plan(spark, base, store=True))


def order_match_repair(spark: SparkSession, base: str) -> DataFrame:
    """Why each unmatched line found no transfer order, and the order it most likely means."""
    p = _plan(spark, base, store=True)
    keyed = insights.order_keyed_lines(p.sales, p.consignments, p.linehaul)
    return order_repair.order_match_repair(keyed, p.table("transfer_orders"), p.order_lookup)


def fuel_surcharge_check(spark: SparkSession, base: str) -> DataFrame:
    """Fuel surcharge that linehaul invoices carry in each month, next to the agreed one."""
    p = _plan(spark, base)
    return card_checks.fuel_surcharge_check(audit.rated_linehaul(p.linehaul_typed, p.linehaul_headers, p.linehaul_card))


def zone_card_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Stores, postcodes and area pairs on invoices that the rate cards lack."""
    p = _plan(spark, base)
    return card_checks.zone_card_coverage(p.consignment_lines, p.linehaul_typed, p.parcel_lines, p.store_card,
                                          p.linehaul_card, p.area_ranges, p.zone_matrix, p.parcel_rates)


def freight_accrual(spark: SparkSession, base: str) -> DataFrame:
    """Freight still to be billed for shipped orders, by lane and month."""
    p = _plan(spark, base, store=True)
    keyed = insights.order_keyed_lines(p.sales, p.consignments, p.linehaul)
    return accruals.freight_accrual(p.table("transfer_orders"), p.order_lookup, keyed)


def invoice_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of invoices that bill the same orders or articles: possibly one bill sent twice."""
    p = _plan(spark, base)
    return overlaps.invoice_overlap(line_store.registered_lines(p), p.registered)


def rate_card_drift(spark: SparkSession, base: str) -> DataFrame:
    """Rate-card entries next to what the carriers really bill for them."""
    p = _plan(spark, base)
    return fair_prices.rate_card_drift(p.consignments, p.linehaul, p.parcels, p.store_card, p.linehaul_card, p.area_ranges,
                                       p.zone_matrix)


def unpriced_line_estimates(spark: SparkSession, base: str) -> DataFrame:
    """Estimated fair prices of billed lines that no rate card prices."""
    p = _plan(spark, base)
    return fair_prices.unpriced_line_estimates(p.consignments, p.linehaul, p.parcels, p.linehaul_card)


def carrier_switch_savings(spark: SparkSession, base: str) -> DataFrame:
    """What each store's linehaul pallets would have cost with the cold-chain carrier."""
    p = _plan(spark, base)
    return savings.carrier_switch_savings(p.linehaul, p.order_lookup, p.store_card)


def carton_consolidation_savings(spark: SparkSession, base: str) -> DataFrame:
    """Carton cost saved by sending a store's consignments of one day as one."""
    p = _plan(spark, base)
    return savings.carton_consolidation_savings(p.consignments, p.store_card)
