"""Stored lines, payments, claims, order repair, status periods, card checks and accruals on rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import random
import statistics
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from freightcheck.operators.codes import Lookups, code_id
from freightcheck.plans import accruals, card_checks, claims, order_repair, workflow

DAY = dt.datetime(2026, 5, 1)


def rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)


def test_codes_become_ids_and_unknown_ones_null(spark):
    df = spark.createDataFrame([("NSW",), ("ACT",), ("nsw",), ("",), (None,)], "s string")
    assert [r[0] for r in df.select(code_id("s", Lookups().states)).collect()] == [1, 8, None, None, None]
    assert [r[0] for r in df.select(code_id("s", {})).collect()] == [None] * 5
    tables = Lookups(carriers={"PARCEL": 7}).tables(spark)
    assert rows(tables["carriers_lookup"], "id", "code") == [(7, "PARCEL")]
    assert tables["stages_lookup"].count() == 6


def _lines(spark, values):
    schema = ("kind string, path string, line_no int, invoice_type string, invoice_id long, order_key string, billed "
              "decimal(18,4), expected decimal(18,4), eligible boolean, uploaded_at timestamp")
    return spark.createDataFrame([(k, p, n, "COLDCHAIN", 1, o, D(b), D(e), ok, DAY + dt.timedelta(days=d))
                                  for k, p, n, o, b, e, ok, d in values], schema)


def test_claims(spark):
    lines = _lines(spark, [
        ("SALES", "b", 1, "T1", 30, 30, True, 2),    # a later file bills T1 again, at its price
        ("SALES", "a", 9, "T1", 30, 20, True, 1),    # the first bill of T1 is too high
        ("SALES", "a", 8, "T1", 30, 20, False, 1),   # not rated, so neither claimed nor the first bill
        ("LINEHAUL", "c", 1, "T1", 5, 5, True, 3),   # another kind
        ("SALES", "d", 1, None, 10, "9.99", True, 1), ("SALES", "d", 2, "", 10, "9.98", True, 1),
        ("SALES", "d", 3, "", 10, 5, True, 1), ("SALES", "d", 4, "T2", 0, 5, True, 1),
        ("SALES", "e", 1, "T3", 9, 2, True, 1),      # left out
        ("SALES", "e", 2, "T3", 9, 2, True, 1), ("SALES", "e", 3, "T3", 9, 12, True, 1)])
    left_out = spark.createDataFrame([("SALES", "e", 1)], "kind string, path string, line_no int")
    assert rows(claims.carrier_claims(lines, left_out), "path", "line_no", "reason", "claim") == [
        ("a", 9, "OVERCHARGED", D(10)), ("b", 1, "BILLED AGAIN", D(30)), ("d", 2, "OVERCHARGED", D("0.02")),
        ("d", 3, "OVERCHARGED", D(5)), ("e", 2, "OVERCHARGED", D(7)), ("e", 3, "BILLED AGAIN", D(9))]


def test_stored_claims_replace_earlier_ones(spark, tmp_path):
    for n in (3, 1):
        table = spark.range(n).selectExpr("id", "if(id = 2, 'PARCEL', 'LINEHAUL') AS invoice_type")
        claims.store_claims(table, f"{tmp_path}/claims")
    assert rows(spark.read.parquet(f"{tmp_path}/claims"), "id", "invoice_type") == [(0, "LINEHAUL")]


def test_order_repair_causes(spark):
    orders = spark.createDataFrame([("TOR-1",), ("TOR2",), ("TOR2",), ("TOR3",), ("TOR 4",), ("tor-4",), ("TOR5",), ("--",), (None,)],
                                   "tor_no string")
    lookup = spark.createDataFrame([("TOR-1", True), ("TOR3", False), ("TOR 4", True), ("tor-4", True), ("TOR5", True), ("--", True)],
                                   "tor_no string, known boolean")
    keys = [None, " -/", "--", "TOR-1", "TOR3", "TOR2", "tor1", "TOR_3", "tor.2", "TOR4", "TOR9"]
    keyed = spark.createDataFrame([("SALES", "p", i, k, False) for i, k in enumerate(keys)] + [("SALES", "p", 99, "TOR5", True)],
                                  "kind string, path string, line_no int, order_key string, tor_matched boolean")
    got = {r.line_no: (r.cause, r.suggested_tor_no, r.would_match)
           for r in order_repair.order_match_repair(keyed, orders, lookup).collect()}
    assert got == {
        0: ("BLANK", None, False), 1: ("BLANK", None, False), 2: ("BLANK", None, False), 3: ("NOT CHECKED", "TOR-1", True),
        4: ("UNKNOWN PLACE", "TOR3", False), 5: ("REPEATED", "TOR2", False), 6: ("SPELLING", "TOR-1", True),
        7: ("SPELLING", "TOR3", False), 8: ("SPELLING", "TOR2", False), 9: ("SPELLING", None, False), 10: ("MISSING", None, False)}


def test_status_periods(spark):
    register = spark.createDataFrame([("a", "PARCEL", 1, "PENDING"), ("b", "PARCEL", 1, "PERMISSION"), ("c", "LINEHAUL", 1, "PENDING")],
                                     "invoice_path string, invoice_type string, invoice_id long, status string")
    day = [DAY + dt.timedelta(days=i) for i in range(5)]
    updates = [(5, "approved ", day[2], "eve"), (2, "PENDING", day[0], "ann"), (3, "PERMISSION", day[1], "bob"),
               (3, "PERMISSION", day[1], "bob"), (4, "REJECTED", day[2], "cat"), (6, "APPROVED", day[3], "dan"), (7, "LOST", day[4], "x")]
    updates = spark.createDataFrame([(i, "PARCEL", 1, s, t, w) for i, s, t, w in updates],
                                    "update_id long, invoice_type string, invoice_id long, status string, updated_at timestamp, updated_by string")
    got = rows(workflow.status_history(register, updates), "invoice_path", "period_no", "status", "valid_from", "valid_to", "changed_by")
    assert got == [
        ("a", 1, "PENDING", None, day[1], None), ("a", 2, "PERMISSION", day[1], day[2], "bob"),
        ("a", 3, "REJECTED", day[2], day[2], "cat"), ("a", 4, "APPROVED", day[2], None, "eve"),
        ("b", 1, "PERMISSION", None, day[0], None), ("b", 2, "PENDING", day[0], day[1], "ann"),
        ("b", 3, "PERMISSION", day[1], day[2], "bob"), ("b", 4, "REJECTED", day[2], day[2], "cat"),
        ("b", 5, "APPROVED", day[2], None, "eve"), ("c", 1, "PENDING", None, None, None)]


@pytest.mark.parametrize("values", [[3.0], [1.0, 2.0], [5.0, 1.0, 9.0], [2.0, 2.0, 2.0, 7.0], [4.0, 1.0, 3.0, 2.0]])
def test_exact_median_of_few(spark, values):
    df = spark.createDataFrame([("k", v) for v in values], "k string, v double")
    assert rows(card_checks.exact_median(df, "k", "v"), "n", "median") == [(len(values), statistics.median(values))]


def test_exact_median_of_many(spark):
    rng = random.Random(3)
    values = {k: [rng.choice([1.0, rng.random() * 3]) for _ in range(n)] for k, n in (("even", 30_000), ("odd", 20_001))}
    df = spark.createDataFrame([(k, v) for k, own in values.items() for v in own], "k string, v double").repartition(7)
    assert dict(rows(card_checks.exact_median(df, "k", "v"), "k", "median")) == {k: statistics.median(v) for k, v in values.items()}


def test_fuel_surcharge_by_month(spark):
    lines = [("2026-03-02", 110, 1, 100), ("2026-03-30", 106, 1, 100), ("2025-03-30", 50, 1, 100), ("2026-07-01", 30, 2, 10),
             ("2026-07-01", 20, 2, 10), ("2026-07-01", 5, 0, 10), (None, 5, 1, 10)]
    rated = spark.createDataFrame([(d, D(b), D(r), D(k), True) for d, b, r, k in lines] + [("2026-07-01", D(9), None, None, False)],
                                  "d string, excl_gst decimal(18,4), rate decimal(10,5), _kg decimal(14,4), rate_matched boolean")
    rated = rated.withColumns({"invoice_date": F.to_date("d"), "_break": F.struct("rate")})
    got = rows(card_checks.fuel_surcharge_check(rated), "month", "line_count", "billed_factor", "scheduled_factor")
    assert [(str(m), n, round(b, 9), s) for m, n, b, s in got] == [
        ("2025-03-01", 1, 0.5, 1.0642), ("2026-03-01", 2, 1.08, 1.0642), ("2026-07-01", 2, 1.25, 1.0)]


def test_card_coverage(spark):
    suburbs = spark.createDataFrame([("p", " bay "), ("p", "Bay"), ("q", "hill"), ("q", "  "), ("q", None), ("r", "HILL ")],
                                    "path string, suburb string")
    store_card = spark.createDataFrame([(1, "ZONE 1", "NORTH BAY", D(1))],
                                       "card_row int, zone string, store_name string, pallet_rate decimal(10,5)")
    linehaul = spark.createDataFrame([("a", 2000, False), ("a", 2000, False), ("b", 3000, False), ("b", 4000, True), ("b", None, False)],
                                     "path string, dest_postal_code int, is_demurrage boolean")
    linehaul_card = spark.createDataFrame([(3000,), (3000,)], "postcode int")
    ranges = spark.createDataFrame([(1, "CORE", 2000, 2010), (2, "EDGE", 2005, 2020), (3, "FAR", 2900, 2900)],
                                   "area_row int, area string, lo int, hi int")
    zones = spark.createDataFrame([("CORE", "EDGE", "M", "1"), ("CORE", "CORE", "M", "2"), ("EDGE", "CORE", "M", None)],
                                  "origin_area string, dest_area string, state_type string, lodgement string")
    rates = spark.createDataFrame([("M", "1", "CORE", 0), ("M", "1", "CORE", 1), ("M", "2", "CORE", 1)],
                                  "state_type string, lodgement string, origin_area string, gst_inclusive int")
    parcels = spark.createDataFrame(
        [("x", 2000, 2015), ("x", 2008, 2000), ("y", 2015, 2000), ("y", 9999, 9999), ("y", None, 9999), ("z", 2900, 2000)],
        "path string, from_postal_code int, to_postal_code int")
    got = card_checks.zone_card_coverage(suburbs, linehaul, parcels, store_card, linehaul_card, ranges, zones, rates)
    assert rows(got, "carrier", "kind", "item", "line_count", "invoice_count") == [
        ("COLDCHAIN", "STORE", "HILL", 2, 2), ("LINEHAUL", "POSTCODE", "2000", 2, 1), ("PARCEL", "AREA_PAIR", "CORE > CORE", 1, 1),
        ("PARCEL", "AREA_PAIR", "EDGE > CORE", 1, 1), ("PARCEL", "AREA_PAIR", "FAR > CORE", 1, 1), ("PARCEL", "POSTCODE", "9999", 2, 1)]


def test_accrual(spark):
    lookup = spark.createDataFrame(
        [("A", "NSW", "VIC", True), ("B", "NSW", "VIC", True), ("C", "NSW", "VIC", True), ("D", "NSW", "VIC", True), ("E", "NSW", None, True),
         ("F", "NSW", None, True), ("G", "WA", "WA", True), ("H", "NSW", "VIC", False), ("I", "NSW", "VIC", True)],
        "tor_no string, source string, dest_state string, known boolean")
    dates = {"C": "2026-02-03", "D": "2026-02-28", "F": "soon", "G": "2026-03-01", "H": "2026-02-01"}
    orders = lookup.select("tor_no").collect()
    orders = spark.createDataFrame([(r.tor_no, dates.get(r.tor_no, "2026-01-01")) for r in orders], "tor_no string, shipment_date string")
    keyed = spark.createDataFrame(
        [("A", D(10), True), ("A", None, True), ("B", D("5.01"), True), ("E", D(7), True), ("I", D(99), False)],
        "order_key string, billed decimal(18,4), tor_matched boolean")
    got = rows(accruals.freight_accrual(orders, lookup, keyed), "source", "dest_state", "month", "open_orders", "billed_orders",
               "mean_cost", "accrual")
    # 15.01 / 2 is 7.505, and twice that is 15.01: only the results are rounded.
    assert got == [("NSW", "VIC", dt.date(2026, 2, 1), 2, 2, D("7.51"), D("15.01")), ("NSW", None, None, 1, 1, D(7), D(7)),
                   ("WA", "WA", dt.date(2026, 3, 1), 1, 0, None, None)]
