"""Line reports, the review queue and the parcel audit on rows worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from freightcheck.operators.audit import audit_parcels
from freightcheck.plans import reports, workflow

RATE, ORDER, ROUTE, CARD = "Rate  Not Matched", " TOR Not Found ", "Route Not Matched", "Rate card not found"
# Billed and agreed amount, and whether order, route and card were found; then the status and the reasons.
LINES = [(("10.00", "10.01", True, True, True), "MATCHED", ""), (("10.02", "10", True, True, True), "NOT MATCHED", RATE),
         (("10", "10", False, False, True), "NOT MATCHED", f"{ORDER}, {ROUTE}"), ((None, "10", True, True, True), "NOT MATCHED", ""),
         (("5", "0", False, False, False), "NOT MATCHED", f"{RATE}, {ORDER}, {ROUTE}, {CARD}")]


def lines(spark, values, **fixed):
    """Lines with numbers from 0, the given amounts and flags, and further columns that are the same for all."""
    schema = "row_no int, billed string, expected string, tor_matched boolean, route_matched boolean, rate_matched boolean"
    df = spark.createDataFrame([(n, *v) for n, v in enumerate(values)], schema)
    return df.selectExpr("*", "'T' AS invoice_type", "1L AS invoice_id", "'p' AS path", *[f"{e} AS {c}" for c, e in fixed.items()])


def verdicts(df, number="row_no"):
    return [(r.status, r.description) for r in df.orderBy(number).collect()]


def test_sales_report(spark):
    df = lines(spark, [v for v, *_ in LINES], charge="CAST(billed AS decimal(18,4))", calculated="CAST(expected AS decimal(18,4))",
               reference="'r'", delivery_name="'d'", charge_description="'c'")
    assert verdicts(reports.sales_line_report(df)) == [tuple(e) for _, *e in LINES]
    assert reports.sales_line_report(df, invoice_id=2).count() == 0


def test_consignment_report(spark):
    # Base and fuel add up to what is billed, pallets and cartons to what is agreed.
    df = lines(spark, [v for v, *_ in LINES], base_charges="CAST(billed AS decimal(18,4)) - 1", fuel_charges="CAST(1 AS decimal(18,4))",
               pallet_calculated="CAST(expected AS decimal(18,4)) + 3", carton_calculated="CAST(-3 AS decimal(18,4))", suburb="'s'",
               reference="'r'", charge_description="'c'", carton_count="1", pallet_count="1")
    found = reports.consignment_line_report(df)
    assert verdicts(found) == [tuple(e) for _, *e in LINES]
    assert [(r.total_charges, r.calculated) for r in found.orderBy("row_no").limit(2).collect()] == [(D(10), D("10.01")), (D("10.02"), D(10))]


def test_linehaul_report(spark):
    extra = (("7", "7", True, True, False), "NOT MATCHED", CARD)      # agrees, but only by chance
    cases = [*LINES, extra]
    columns = dict(excl_gst="CAST(billed AS decimal(18,4))", calculated="CAST(expected AS decimal(18,4))", line_no="row_no",
                   consignment_no="'c'", origin="'o'", dest_zone="'z'", goods_description="'g'", item_count="1", weight="1", cube="1")
    df = lines(spark, [v for v, *_ in cases], is_demurraged="false", **columns)
    assert verdicts(reports.linehaul_line_report(df), "line_no") == [tuple(e) for _, *e in cases]
    waiting = lines(spark, [("7", "7", False, False, False)], is_demurraged="true", **columns)
    assert verdicts(reports.linehaul_line_report(waiting), "line_no") == [("DEMURRAGE", f"{ORDER}, {ROUTE}, {CARD}")]


def test_parcel_report(spark):
    columns = dict(amt_incl_tax="CAST(billed AS decimal(18,4))", calculated_amt_incl_tax="CAST(expected AS decimal(18,4))",
                   amt_excl_tax="1", calculated_amt_excl_tax="2", from_postal_code="1", to_postal_code="2", billed_weight="1",
                   article_id_matched="tor_matched")
    df = lines(spark, [v for v, *_ in LINES], from_state="if(row_no = 1, 'XX', 'NSW')", **columns)
    # The second line's state isn't in the list; a wrong route gives no reason here.
    assert verdicts(reports.parcel_line_report(df, ("NSW",))) == [
        ("MATCHED", ""), ("NOT MATCHED", " Article ID Not Found "), ("NOT MATCHED", ""),
        ("NOT MATCHED", f"{RATE},  Article ID Not Found , {CARD}")]


def test_decisions_without_an_invoice(spark):
    register = spark.createDataFrame([("PARCEL", 1)], "invoice_type string, invoice_id long")
    updates = spark.createDataFrame([(n, t, i, "APPROVED", dt.datetime(2026, 1, 1), "x") for n, t, i in (
        (1, "PARCEL", 1), (2, "PARCEL", -1), (3, "LINEHAUL", 1), (3, "LINEHAUL", 1))],
        "update_id long, invoice_type string, invoice_id long, status string, updated_at timestamp, updated_by string")
    assert sorted(r.update_id for r in workflow.unmatched_updates(register, updates).collect()) == [2, 3]


def test_parcels_need_both_tax_bases(spark):
    ranges = spark.createDataFrame([(n, a, c, c) for n, (a, c) in enumerate((("IN", 1), ("OUT", 2), ("BOTH", 3), ("NONE", 4)))],
                                   "area_row int, area string, lo int, hi int")
    zones = spark.createDataFrame([(a, "IN", a, "M") for a in ("IN", "OUT", "BOTH")],
                                  "origin_area string, dest_area string, state_type string, lodgement string")
    rate = "tier_0_5 decimal(10,5), tier_1 decimal(10,5), tier_3 decimal(10,5), tier_5 decimal(10,5), base decimal(10,5), per_kg decimal(10,5)"
    rates = spark.createDataFrame([(a, "M", a, g, *[D(10 + g)] * 6) for a, g in (("IN", 1), ("OUT", 0), ("BOTH", 0), ("BOTH", 1))],
                                  f"state_type string, lodgement string, origin_area string, gst_inclusive int, {rate}")
    report = spark.createDataFrame([("once", 1), ("twice", 1), ("twice", 1)], "awb string, destination_postcode int")
    ends = [(1, 1, "once"), (2, 1, "twice"), (3, 1, "once"), (4, 1, "once"), (None, 1, "once"), (9, 1, "once")]
    parcels = spark.createDataFrame([(n, a, b, c) for n, (a, b, c) in enumerate(ends)],
                                    "row_no int, from_postal_code int, to_postal_code int, article_id string")
    others = ("path", "customer", "region", "from_state", "to_state", "consignment_id")
    parcels = parcels.selectExpr("*", *[f"'{c}' AS {c}" for c in others], "1L AS invoice_id", "CAST(1 AS decimal(14,4)) AS billed_weight",
                                 "CAST(9 AS decimal(18,4)) AS amt_incl_tax", "CAST(8 AS decimal(18,4)) AS amt_excl_tax",
                                 "date'2026-01-01' AS billing_date")
    found = audit_parcels(parcels, ranges, zones, rates, report).orderBy("row_no").collect()
    assert [(r.calculated_amt_incl_tax, r.calculated_amt_excl_tax, r.rate_matched, r.article_id_matched, r.issue) for r in found] == [
        (D(11), D(0), False, True, "RATE_NOT_FOUND"), (D(0), D(10), False, False, "RATE_NOT_FOUND"), (D(11), D(10), True, True, None),
        (D(0), D(0), False, True, "ZONE_NOT_FOUND"), (D(0), D(0), True, False, "FROM_POSTCODE_MISSING"),
        (D(0), D(0), False, False, "POSTCODE_NO_AREA")]
