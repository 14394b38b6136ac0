"""Journal, overlaps, savings, card drift and price estimates on rows worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from freightcheck.plans import fair_prices, journal, savings

DAY = dt.datetime(2026, 5, 31, 23, 0)
LINEHAUL = ("path string, line_no int, consignment_no string, item_count decimal(14,4), weight decimal(14,4), cube decimal(14,4), "
            "excl_gst decimal(18,4), calculated decimal(18,4), rate_matched boolean, tor_matched boolean, is_demurraged boolean, "
            "dest_postal_code int")
PARCELS = ("path string, row_no int, from_postal_code int, to_postal_code int, billed_weight decimal(14,4), amt_incl_tax decimal(18,4), "
           "calculated_amt_incl_tax decimal(18,4), rate_matched boolean")
CONSIGNMENTS = ("path string, row_no int, suburb string, zone string, delivery_date date, carton_count decimal(14,4), "
                "pallet_count decimal(14,4), base_charges decimal(18,4), fuel_charges decimal(18,4), pallet_calculated decimal(18,4), "
                "carton_calculated decimal(18,4), rate_matched boolean, issue string")


def rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)


def money(*values):
    return tuple(None if v is None else D(v) for v in values)


def linehaul(spark, values):
    """Lines given as number, consignment, items, weight, cube, billed, expected, rated, matched, demurrage, postcode."""
    return spark.createDataFrame([("l", n, c, *money(i, w, q, b, e), *flags) for n, c, i, w, q, b, e, *flags in values], LINEHAUL)


def consignments(spark, values):
    """Lines given as suburb, zone, day of May, cartons, pallets, billed, carton price, issue."""
    return spark.createDataFrame(
        [("c", n, s, z, d and dt.date(2026, 5, d), *money(c, p, b, 0, 0, e), issue != "STORE_NOT_ON_CARD", issue)
         for n, (s, z, d, c, p, b, e, issue) in enumerate(values)], CONSIGNMENTS)


def store_card(spark):
    return spark.createDataFrame([(1, "ZONE 1", "NORTH BAY", D(10)), (2, "ZONE 2", "HILL", D("2.005")), (3, "ZONE 3", "TWIN", D(1)),
                                  (4, "ZONE 3", "TWIN", D(1))],
                                 "card_row int, zone string, store_name string, pallet_rate decimal(10,5)")


def linehaul_card(spark):
    return spark.createDataFrame([(row, code, n, D(lo), D(hi), D(1)) for row, code in ((1, 2000), (2, 3000))
                                  for n, lo, hi in ((1, 0, 100), (2, 100, 500))],
                                 "card_row int, postcode int, break_no int, lo decimal(14,4), hi decimal(14,4), rate decimal(10,5)")


def test_journal_balances_and_posts_once(spark, tmp_path):
    released = spark.createDataFrame([("a", "COLDCHAIN", 1, DAY), ("b", "PARCEL", 2, DAY + dt.timedelta(days=1))],
                                     "invoice_path string, invoice_type string, invoice_id long, approved_at timestamp")
    lines = spark.createDataFrame([(p, t, k, o, m, None if b is None else D(b)) for p, t, k, o, m, b in [
        ("a", "COLDCHAIN", "SALES", "T1", True, 5), ("a", "COLDCHAIN", "CONSIGNMENT", "T2", True, 6), ("a", "COLDCHAIN", "SALES", "T1", True, 5),
        ("a", "COLDCHAIN", "SALES", "T3", True, None), ("a", "COLDCHAIN", "SALES", "T1", False, 1), ("a", "COLDCHAIN", "SALES", None, False, 2),
        ("a", "LINEHAUL", "LINEHAUL", "T1", True, 99),    # another carrier's audit of that path
        ("b", "PARCEL", "PARCEL", "T1", True, 7), ("held", "PARCEL", "PARCEL", "x", True, 8)]],
        "path string, invoice_type string, kind string, order_key string, order_matched boolean, billed decimal(18,4)")
    lookup = spark.createDataFrame([("T1", "S1"), ("T2", "S1"), ("T3", "S2")], "tor_no string, to_code string")
    entries = journal.journal_entries(released, lines, lookup)
    may, june = dt.date(2026, 5, 1), dt.date(2026, 6, 1)
    expected = [("a", "S1", may, 3, D(16)), ("a", "S2", may, 1, D(0)), ("a", None, may, 2, D(3)), ("b", None, june, 1, D(7))]
    columns = ("invoice_path", "store_no", "month", "line_count", "amount")
    assert rows(entries, *columns) == expected

    target = str(tmp_path)
    journal.post_entries(entries.where("invoice_path = 'a'"), target, 1)
    for run in (1, 2, 2):   # a repeated run and a later one
        journal.post_entries(entries if run == 2 else entries.where("invoice_path = 'a'"), target, run)
    assert rows(journal.posted_entries(spark, target), *columns) == expected


def test_switching_carriers(spark):
    lookup = spark.createDataFrame([("T1", "1", "HILL"), ("T2", "1", "HILL"), ("T3", "2", "TWIN"), ("T4", "3", "BAY")],
                                   "tor_no string, to_code string, store_name string")
    lines = linehaul(spark, [
        (1, "PBT1", 1, 1, 1, 9, "20.10", True, True, False, 2000), (2, "T2", 2, 1, 1, 9, 1, True, True, False, 2000),
        (3, "T1", 5, 1, 1, 9, 9, True, True, True, 2000), (4, "T1", 0, 1, 1, 9, 9, True, True, False, 2000),
        (5, "T1", 5, 1, 1, 9, None, True, True, False, 2000), (6, "T1", 5, 1, 1, 9, 9, False, True, False, None),
        (7, "T1", 5, 1, 1, 9, 9, True, False, False, 2000), (8, "T3", 1, 1, 1, 9, 9, True, True, False, 2000),
        (9, "T4", 1, 1, 1, 9, 9, True, True, False, 2000)])
    got = savings.carrier_switch_savings(lines, lookup, store_card(spark))
    # 3 pallets at 2.005 are 6.015; a name on two card rows, or within a longer one, has no price.
    assert rows(got, "store_no", "line_count", "pallets", "linehaul_cost", "coldchain_cost", "saving") == [
        ("1", 2, D(3), D("21.10"), D("6.02"), D("15.08")), ("2", 1, D(1), D(9), None, None), ("3", 1, D(1), D(9), None, None)]


def test_sending_cartons_together(spark):
    lines = consignments(spark, [
        ("bay", "ZONE 1", 1, 4, 0, 1, 45, None), ("North Bay", "ZONE 1", 1, 4, 0, 1, 45, None), ("BAY", "ZONE 1", 1, 0, 0, 1, 45, None),
        ("bay", "ZONE 1", 2, 4, 0, 1, 45, None), ("bay", "ZONE 1", None, 4, 0, 1, 45, None), ("bay", "ZONE 1", 2, None, 0, 1, None, None),
        ("hill", "ZONE 2", 2, 25, 0, 1, 100, None), ("hill", "ZONE 2", 2, 25, 0, 1, 100, None),
        ("twin", "", 2, 25, 0, 1, 0, "STORE_AMBIGUOUS"), ("twin", "", 2, 25, 0, 1, 0, "STORE_AMBIGUOUS")])
    got = savings.carton_consolidation_savings(lines, store_card(spark))
    # Eight cartons cost 45 + 2 * 3, and fifty 100 + 20 * 3.
    assert rows(got, "store_name", "consignments", "cartons", "separate_cost", "combined_cost", "saving") == [
        ("HILL", 2, D(50), D(200), D(160), D(40)), ("NORTH BAY", 3, D(8), D(135), D(51), D(84))]


def test_card_drift(spark):
    cons = consignments(spark, [("bay", "ZONE 1", 1, 1, 0, 90, 45, None), ("Bay", "ZONE 1", 1, 1, 0, 45, 45, None),
                                ("hill", "ZONE 2", 1, 1, 0, None, 55, None), ("twin", "", 1, 1, 0, 5, 0, "STORE_AMBIGUOUS")])
    # 100 kg lie in both breaks: the higher one counts.
    lines = linehaul(spark, [(1, "x", 1, "0.1", 0, 11, 10, True, False, False, 2000), (2, "x", 1, 0, 1, "10.01", 10, True, False, False, 2000),
                             (3, "x", 1, "0.05", 0, 5, 10, True, False, False, 2000), (4, "x", 1, 1, 1, 7, 7, True, False, True, None),
                             (5, "x", 1, 1, 1, 7, 0, False, False, False, None)])
    ranges = spark.createDataFrame([(1, "CORE", 2000, 2010), (2, "EDGE", 2005, 2020)], "area_row int, area string, lo int, hi int")
    zones = spark.createDataFrame([("CORE", "EDGE", "METRO", "M1"), ("CORE", "CORE", "METRO", "M1")],
                                  "origin_area string, dest_area string, state_type string, lodgement string")
    parcels = spark.createDataFrame([("p", 1, 2000, 2015, D(1), D(6), D(5), True), ("p", 2, 2008, 2001, D(1), D(5), D(5), True),
                                     ("p", 3, 2000, 2015, D(1), D(5), D(5), True), ("p", 4, 2000, 2015, D(1), D(9), D(5), False),
                                     ("p", 5, None, 2015, D(1), D(9), D(0), True)], PARCELS)
    got = fair_prices.rate_card_drift(cons, lines, parcels, store_card(spark), linehaul_card(spark), ranges, zones)
    assert [(*r[:4], round(r[4], 9)) for r in rows(got, "carrier", "entry", "line_count", "off_count", "billed_factor")] == [
        ("COLDCHAIN", "NORTH BAY", 2, 1, 1.5), ("LINEHAUL", "2000/1", 1, 1, 0.5), ("LINEHAUL", "2000/2", 2, 1, 1.0505),
        ("PARCEL", "METRO,M1,CORE", 3, 1, 1.0)]


def test_estimates_for_unpriced_lines(spark):
    cons = consignments(spark, [("bay", "ZONE 1", 1, 1, None, 40, 45, None), ("hill", "ZONE 2", 1, 1, None, 50, 45, "ORDER_NOT_FOUND"),
                                ("bay", "ZONE 1", 1, 1, 0, 70, 45, None), ("far", "", 1, 1, None, 60, 0, "STORE_NOT_ON_CARD"),
                                ("twin", "", 1, 2, None, 60, 0, "STORE_AMBIGUOUS"), ("far", "", 1, 1, None, None, 0, "STORE_NOT_ON_CARD")])
    lines = linehaul(spark, [
        (1, "x", 1, "0.2", 0, 20, 10, True, False, False, 2000), (2, "x", 1, "0.4", 0, 80, 10, True, False, False, 3000),
        (3, "x", 1, "0.05", 0, 50, 10, True, False, False, 3000), (4, "x", 1, "0.3", 0, 50, 0, False, False, False, None),
        (5, "x", 1, None, 1, 50, 0, False, False, False, None), (6, "x", 1, 0, 0, 50, 0, True, False, False, 2000),
        (7, "x", 1, 9, 0, 50, 0, False, False, False, None), (8, "x", 1, "0.3", 0, 50, 50, False, False, True, None)])
    parcels = spark.createDataFrame([("p", 1, 1, 1, D("1.2"), D(6), D(5), True), ("p", 2, 1, 1, D(2), D(8), D(0), False),
                                     ("p", 3, None, 1, D("0.5"), D(8), D(0), True)], PARCELS)
    got = rows(fair_prices.unpriced_line_estimates(cons, lines, parcels, linehaul_card(spark)), "kind", "line_no", "comparable_lines",
               "estimate", "excess")
    # Line 4 of the linehaul invoice: 300 kg at the mean of 0.1 and 0.2 a kilogram.
    assert [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in got] == [
        ("CONSIGNMENT", 3, 2, 45.0, 15.0), ("CONSIGNMENT", 4, 0, None, None), ("LINEHAUL", 4, 2, 45.0, 5.0),
        ("LINEHAUL", 5, 0, None, None), ("LINEHAUL", 6, 0, None, None), ("LINEHAUL", 7, 0, None, None), ("PARCEL", 2, 1, 6.0, 2.0),
        ("PARCEL", 3, 0, None, None)]
