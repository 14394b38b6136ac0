"""Operators on small rows built here: worked pricing examples, edges and odd rows."""

from __future__ import annotations

import random
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, IntegerType, StringType, StructField, StructType)

from freightcheck.functions.scan import fill_forward, number_rows
from freightcheck.operators import extract, ocr, pricing
from freightcheck.operators.matching import match_orders, transfer_order_lookup
from freightcheck.plans import  reports, workflow

D = Decimal


def test_charge_text_pricing(spark):
    texts = ["10 @ 0.80 = 8.00, 24 @ 0.80 = 19.20, 59 @ 0.80 = 47.20",
             "3 x $4.00 = $12.00", "3 x $4.00", "Flat fee", "Fee $15", "2 x $600.00 = $1,200.00", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: (r.p.calculated, r.p.rate_matched) for r in
           df.select("i", pricing.price_charge_text(F.col("t")).alias("p")).collect()}
    assert got[0] == (D("74.4000"), True)
    assert got[1] == (D("12.0000"), True)
    assert got[2] == (D("12.0000"), True)
    assert got[3] == (D("0.0000"), True)
    assert got[4] == (D("0.0000"), False)
    assert got[5] == (D("0.0000"), False)
    assert got[6] == (D("0.0000"), True)


def test_carton_tariff_edges(spark):
    cases = [("ZONE 1", 0, 45), ("ZONE 1", 6, 45), ("ZONE 1", 7, 48), ("ZONE 1", 21, 90), ("ZONE 1", 22, 90),
             ("ZONE 1", 30, 90), ("ZONE 1", 31, 93), ("ZONE 2", 10, 67), ("ZONE 3", 40, 140), ("ZONE 4", 10, 0),
             ("ZONE 1", None, None), ("ZONE 3 ", 10, 0)]
    df = spark.createDataFrame([(z, None if n is None else D(n)) for z, n, _ in cases], "z string, n decimal(14,4)")
    got = [r.p for r in df.select(pricing.carton_price(F.col("z"), F.col("n")).alias("p")).collect()]
    assert got == [None if e is None else D(e).quantize(D("0.0001")) for _, _, e in cases]


def test_linehaul_break_and_fuel(spark):
    breaks = [(1, D(0), D(500), D("0.99")), (2, D(500), D(1000), D("0.25"))]
    rows = spark.createDataFrame([(m,) for m in (3, 4, 5, 6, 7)], "m int")
    schema = "array<struct<break_no:int,lo:decimal(14,4),hi:decimal(14,4),rate:decimal(10,5)>>"
    b = F.lit(None).cast(schema)
    b = F.array(*[F.struct(F.lit(n).alias("break_no"), F.lit(lo).cast("decimal(14,4)").alias("lo"),
                           F.lit(hi).cast("decimal(14,4)").alias("hi"), F.lit(r).cast("decimal(10,5)").alias("rate"))
                  for n, lo, hi, r in breaks])
    kg = pricing.chargeable_kg(F.lit(D("0.4")).cast("decimal(14,4)"), F.lit(D("2.4")).cast("decimal(14,4)"))
    picked = pricing.pick_break(b, kg)
    price = F.round(picked["rate"] * kg * (F.lit(1) + pricing.fuel_percent(F.col("m")) / 100), 2)
    got = [r.p for r in rows.select(price.alias("p")).orderBy("m").collect()]
    assert got == [D("159.63"), D("165.93"), D("162.92"), D("170.39"), D("150.00")]
    edge = spark.createDataFrame([(D(500),), (D(1001),)], "kg decimal(14,4)")
    got = [r.b for r in edge.select(pricing.pick_break(b, F.col("kg"))["break_no"].alias("b")).collect()]
    assert got == [2, None]


def test_parcel_tiers(spark):
    rates = F.struct(*[F.lit(v).cast("decimal(10,5)").alias(n) for n, v in
                       [("tier_0_5", 5), ("tier_1", 7), ("tier_3", 9), ("tier_5", 12), ("base", 10), ("per_kg", "1.5")]])
    df = spark.createDataFrame([(D(w),) for w in ("0.3", "1", "1.1", "3.1", "5", "5.1")], "w decimal(14,4)")
    got = [r.p for r in df.select(pricing.parcel_price(F.col("w"), rates).alias("p")).collect()]
    assert got == [D(v).quantize(D("0.0001")) for v in (7, 7, 9, 12, 12, 19)]


def test_postcode_area_first_row_wins(spark):
    rows = [(1, "A", 2000, 2100), (2, "B", 2050, 2200), (3, "C", 2302, 2300), (4, "D", None, 2400)]
    ranges = spark.createDataFrame(rows, "area_row int, area string, lo int, hi int")
    got = {r.postcode: r.area for r in pricing.postcode_areas(ranges).collect()}
    assert got == {p: "A" if p <= 2100 else "B" for p in range(2000, 2201)}


def test_stage_log_adds_approval_only_where_approved(spark):
    current = spark.createDataFrame([("a", "PARCEL", 1, "APPROVED"), ("b", "PARCEL", 2, "REJECTED")],
                                    "invoice_path string, invoice_type string, invoice_id long, status string")
    got = {(r.invoice_path, r.stage_no): r.stage for r in workflow.stage_log(current).collect()}
    stages = ["EXTRACTED", "SUPPLIERMATCH", "RATECARDMATCH", "ORDERMATCH", "READY"]
    assert got == {(p, i + 1): s for p in "ab" for i, s in enumerate(stages)} | {("a", 6): "APPROVEDFORPAYMENT"}


def test_store_card_hits(spark):
    card = spark.createDataFrame([(1, "ZONE 1", "NORTH BAY", D(80)), (2, "ZONE 2", "SOUTH BAY", D(90))],
                                 "card_row int, zone string, store_name string, pallet_rate decimal(10,5)")
    subs = spark.createDataFrame([("NORTH",), ("BAY",), ("",), ("HILL",), ("N.RTH",)], "s string")
    got = {r.s: (r.hits, r.zone) for r in pricing.store_card_hits(subs, card).collect()}
    assert got["NORTH"] == (1, "ZONE 1")
    assert got["BAY"][0] == 2 and got[""][0] == 2
    assert got["HILL"][0] == 0
    assert got["N.RTH"][0] == 0  # a literal match, not a pattern


def _sheet(spark, path, sheet, rows):
    schema = StructType([StructField("path", StringType()), StructField("sheet", StringType()),
                         StructField("sheet_no", IntegerType()), StructField("row_no", IntegerType()),
                         StructField("cells", ArrayType(StringType()))])
    return spark.createDataFrame([(path, sheet, 0, i, c) for i, c in rows], schema)


def test_consignment_charge_rows(spark):
    w = [None] * 10

    def row(*cells):
        return list(cells) + [None] * (10 - len(cells))
    rows = [
        (0, row("Consignments and Manifests")),
        (1, row("RATES", None, "orphan", *w[:5], "1.00", "1.00")),
        (2, row("REFERENCE", "CUSTOMER NAME")),
        (3, row("MANIFEST 1 - TRUCK 2")),
        (4, row("tor1", "C", "Bay", "2026-01-02", "10", "1")),
        (5, row("RATES", None, "first", *w[:5], "50.00", "5.00")),
        (6, row(None, None, None)),
        (7, row("MISC", None, "second", *w[:5], "8.00", "0")),
        (8, row("TOR2", "D", None, "02/01/2026", "", "x")),
        (9, row("Reference", "again")),
        (10, row("TOR3", "E", "Hill", "2026-02-30", "3", "0")),
        (11, row("RATES", None, None, *w[:5], "n/a", "2.50")),
        (12, row("TOTAL")),
    ]
    df = _sheet(spark, "a.xlsx", "Consignments and Manifests", rows)
    got = {r.row_no: r for r in extract.consignment_lines(df).collect()}
    assert sorted(got) == [4, 8, 10]
    assert got[4].reference == "TOR1" and got[4].charge_description == "second"
    assert (got[4].base_charges, got[4].fuel_charges) == (D("8.0000"), D("0.0000"))
    assert got[8].charge_description == "" and got[8].base_charges == D(0) and got[8].pallet_count is None
    assert got[8].delivery_date is None and got[8].carton_count is None
    assert got[10].delivery_date is None and got[10].base_charges == D(0) and got[10].fuel_charges == D("2.5")


def test_sales_lines_and_header(spark):
    sales = [(0, ["Sale Orders", None]), (1, ["DATE ADDED", "ID", "REFERENCE", "DELIVERY NAME", "CHARGE DESCRIPTION", "CHARGE"]),
             (2, ["2026-01-27", "S1", "tor1", "X", "3 x 4.00", " 12.00 "]),
             (3, [None, None, None, None, None, None]),
             (4, ["31/02/2026", "S2", "T", "Y", "z", "TBC"]),
             (5, [None, None, None, None, "Total", "12.00"])]
    cover = [(0, [None, None]), (1, [None, "Invoice Date: 28/01/2026"]), (2, [None, "Invoice 77"])]
    df = _sheet(spark, "a.xlsx", "Sale Orders", sales).unionByName(_sheet(spark, "a.xlsx", "Cover", cover))
    lines = {r.row_no: r for r in extract.sales_lines(df).collect()}
    assert sorted(lines) == [2, 3, 4]
    assert lines[2].charge == D("12.0000") and str(lines[2].date_added) == "2026-01-27"
    assert lines[4].date_added is None and lines[4].charge is None
    head = extract.cold_chain_header(df).collect()
    assert [(h.invoice_id, h.total) for h in head] == [(28, D("12.0000"))]


def test_order_lookup_unique_numbers(spark):
    orders = spark.createDataFrame([("T1", "1", "9"), ("T2", "1", "9"), ("T2", "1", "9"), ("T3", "5", "9")],
                                   "tor_no string, from_code string, to_code string")
    depots = spark.createDataFrame([("1", "NSW"), ("1", "ACT")], "dc_no string, state string")
    stores = spark.createDataFrame([("9", "vic", "North Bay")], "store_no string, state string, store_name string")
    lookup = transfer_order_lookup(orders, depots, stores)
    got = {r.tor_no: (r.source, r.dest_state, r.store_name, r.known) for r in lookup.collect()}
    assert got == {"T1": ("ACT", "VIC", "NORTH BAY", True), "T3": (None, "VIC", "NORTH BAY", False)}
    lines = spark.createDataFrame([("T1", "to north bay"), ("T2", "x"), ("T3", "north bay"), ("T9", "y")],
                                  "k string, text string")
    m = {r.k: (r.tor_matched, r.route_matched, r.tor_source) for r in
         match_orders(lines, F.col("k"), lookup, F.col("text")).collect()}
    assert m == {"T1": (True, True, "ACT"), "T2": (False, False, ""), "T3": (False, False, ""),
                 "T9": (False, False, "")}


def test_variance_summary_worked_example(spark):
    register = spark.createDataFrame([("p", "COLDCHAIN", 1), ("q", "COLDCHAIN", 2)],
                                     "invoice_path string, invoice_type string, invoice_id bigint")
    rows = [(D(100), D(100), True), (D("100.01"), D(100), True), (D(110), D(100), True), (D(95), D(100), True),
            (D(15), D(0), False)]
    lines = spark.createDataFrame([("p", b, e, r, True, True) for b, e, r in rows],
                                  "path string, charge decimal(18,4), calculated decimal(18,4), rate_matched boolean, "
                                  "tor_matched boolean, route_matched boolean")
    out = {r.invoice_path: r for r in
           reports.variance_summary(register, lines, "COLDCHAIN", reports.sales_rule()).collect()}
    p = out["p"]
    assert (p.matched_line_items, p.total_line_items) == (2, 5)
    assert (p.total_amount, p.over_charged, p.under_charged) == (D("405.0100"), D("10.0100"), D("5.0000"))
    q = out["q"]
    assert (q.tor_status, q.delivery_route, q.total_line_items, q.total_amount) == ("TOR FOUND", "Matched", 0, D(0))


def test_fill_forward_and_numbering_match_brute_force(spark):
    rng = random.Random(7)
    data = []
    for doc in range(3):
        for i in range(rng.randint(5, 60)):
            data.append((f"d{doc}", i, i if rng.random() < 0.2 else None))
    df = spark.createDataFrame(data, "path string, row_no int, v int").withColumn("blk", F.floor(F.col("row_no") / 7))
    filled = {(r.path, r.row_no): r.out for r in fill_forward(df, ["path"], "blk", ["row_no"], "v", "out").collect()}
    numbered = {(r.path, r.row_no): (r.n, r.total) for r in
                number_rows(df, ["path"], "blk", ["row_no"], "n", "total").collect()}
    for doc in {p for p, _, _ in data}:
        rows = sorted((r, v) for p, r, v in data if p == doc)
        last = None
        for k, (r, v) in enumerate(rows):
            last = v if v is not None else last
            assert filled[(doc, r)] == last
            assert numbered[(doc, r)] == (k + 1, len(rows))


def _page(spark):
    # A made-up OCR page: a 2x2 table with one childless cell and one tick
    # box, and two form fields, one of them without a value.
    def blk(i, t, text=None, sel=None, r=None, c=None, ent=None, rels=None):
        return {"Id": i, "BlockType": t, "Text": text, "SelectionStatus": sel, "RowIndex": r, "ColumnIndex": c,
                "EntityTypes": ent, "Relationships": rels}
    blocks = [
        blk("w1", "WORD", "Collection"), blk("w2", "WORD", "Date"), blk("s1", "SELECTION_ELEMENT", sel="SELECTED"),
        blk("c1", "CELL", r=1, c=1, rels=[{"Type": "CHILD", "Ids": ["w1", "w2"]}]),
        blk("c2", "CELL", r=1, c=2, rels=[{"Type": "CHILD", "Ids": ["s1"]}]),
        blk("c3", "CELL", r=2, c=2),
        blk("t1", "TABLE", rels=[{"Type": "CHILD", "Ids": ["c1", "c2", "c3"]}]),
        blk("w3", "WORD", "Due"), blk("w4", "WORD", "Date:"), blk("w5", "WORD", "5"), blk("w6", "WORD", "Apr"),
        blk("v1", "KEY_VALUE_SET", ent=["VALUE"], rels=[{"Type": "CHILD", "Ids": ["w5", "w6", "s1"]}]),
        blk("k1", "KEY_VALUE_SET", ent=["KEY"], rels=[{"Type": "VALUE", "Ids": ["v1"]},
                                                     {"Type": "CHILD", "Ids": ["w3", "w4"]}]),
        blk("k2", "KEY_VALUE_SET", ent=["KEY"], rels=[{"Type": "CHILD", "Ids": ["w3"]}]),
    ]
    schema = ("path string, page int, blocks array<struct<Id:string, BlockType:string, Text:string, "
              "SelectionStatus:string, RowIndex:int, ColumnIndex:int, EntityTypes:array<string>, "
              "Relationships:array<struct<Type:string, Ids:array<string>>>>>")
    return spark.createDataFrame([("x.pdf", 1, blocks)], schema)


def test_ocr_tables_and_fields(spark):
    pages = _page(spark)
    cells = {r.row_index: r.cells for r in ocr.table_cells(pages).collect()}
    assert cells == {1: ["Collection Date", "SELECTED"], 2: [None, ""]}
    kv = [(r.key_no, r.key, r.value) for r in ocr.key_values(pages).orderBy("key_no").collect()]
    assert kv == [(1, "Due Date: ", "5 Apr X "), (2, "Due ", "")]


def test_charge_text_with_a_number_too_large_goes_to_review(spark):
    df = spark.createDataFrame([("10 x 2.00 = 20.00, 123456789012345 x 2 = 1",), ("10 x 2.00 = 20.00",)], "t string")
    got = [tuple(r.p)[:2] for r in df.select(pricing.price_charge_text(F.col("t")).alias("p")).collect()]
    assert got == [(None, False), (20, True)]


def test_quarantine_reasons(spark):
    accepted = spark.createDataFrame([("a", "LINEHAUL"), ("b", "LINEHAUL"), ("c", "LINEHAUL"), ("d", "other"), ("e", "PARCEL")],
                                     "path string, invoice_type string")
    headers = spark.createDataFrame([("a", "LINEHAUL", 1), ("b", "LINEHAUL", 2), ("e", "PARCEL", 3)],
                                    "path string, invoice_type string, invoice_id long")
    rows = spark.createDataFrame([("a", ["Collection Date", "x"]), ("b", ["COLLECTION DATE"]), ("a", ["1"])],
                                 "path string, cells array<string>")
    got = workflow.quarantined_uploads(accepted, headers, ocr.charge_tables(rows))
    assert {r.path: r.reason for r in got.collect()} == {
        "b": "NO_CHARGE_TABLE", "c": "NO_READABLE_HEADER", "d": "UNKNOWN_CARRIER"}
