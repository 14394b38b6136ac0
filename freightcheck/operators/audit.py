"""End-to-end audits of the four kinds of invoice line.

Each audit takes typed lines, the header of their document and the
reference tables, and returns one audited fact row per line: the re-priced
amount, the match flags and an ``issue`` code naming the first reason the
line could not be fully checked (NULL when it was).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightcheck.functions.cells import MONEY
from freightcheck.operators.matching import match_orders, unique_articles
from freightcheck.operators.pricing import (CARTON_TARIFF, FUEL_SCHEDULE, carton_price, chargeable_kg,
                                            fuel_percent, linehaul_card_by_postcode, parcel_price,
                                            pick_break, postcode_areas, price_charge_text,
                                            store_card_hits)

COLDCHAIN = "COLDCHAIN"
LINEHAUL = "LINEHAUL"
PARCEL = "PARCEL"

SALES_COLUMNS = ["invoice_type", "invoice_id", "path", "row_no", "date_added", "sale_id", "reference",
                 "delivery_name", "charge_description", "charge", "calculated", "rate_matched",
                 "tor_matched", "route_matched", "source", "destination", "description", "issue"]
CONSIGNMENT_COLUMNS = ["invoice_type", "invoice_id", "path", "row_no", "reference", "customer_name",
                       "suburb", "delivery_date", "carton_count", "pallet_count", "charge_description",
                       "base_charges", "fuel_charges", "pallet_calculated", "carton_calculated", "zone",
                       "rate_matched", "tor_matched", "route_matched", "source", "destination",
                       "description", "issue"]
LINEHAUL_COLUMNS = ["invoice_type", "invoice_id", "path", "line_no", "collection_date", "trip_code",
                    "consignment_no", "origin", "destination", "dest_zone", "goods_description",
                    "item_count", "weight", "cube", "excl_gst", "calculated", "rate_matched",
                    "route_matched", "tor_matched", "source_state", "dest_state", "is_demurraged",
                    "dest_postal_code", "issue"]
PARCEL_COLUMNS = ["invoice_type", "invoice_id", "path", "row_no", "customer", "region", "from_state",
                  "to_state", "from_postal_code", "to_postal_code", "amt_incl_tax", "amt_excl_tax",
                  "consignment_id", "article_id", "billing_date", "billed_weight",
                  "calculated_amt_incl_tax", "calculated_amt_excl_tax", "description",
                  "article_id_matched", "route_matched", "rate_matched", "issue"]


def _order_issue() -> Column:
    return F.when(~F.col("tor_found"), F.lit("ORDER_NOT_FOUND")) \
        .when(~F.col("tor_matched"), F.lit("ORDER_CODES_UNKNOWN")) \
        .when(~F.col("route_matched"), F.lit("ROUTE_MISMATCH"))


def _with_invoice(lines: DataFrame, headers: DataFrame) -> DataFrame:
    ids = headers.filter(F.col("invoice_id").isNotNull()).select("path", "invoice_id")
    return lines.join(ids, "path")


def audit_sales(lines: DataFrame, headers: DataFrame, orders: DataFrame) -> DataFrame:
    """Re-price each sales line from its charge text and match its transfer order.

    Lines of workbooks without an invoice number are left out.
    """
    priced = (_with_invoice(lines, headers)
              .withColumn("_p", price_charge_text(F.col("charge_description"))))
    matched = match_orders(priced, F.col("reference"), orders, F.col("delivery_name"))
    return matched.select(
        F.lit(COLDCHAIN).alias("invoice_type"), "invoice_id", "path", "row_no", "date_added", "sale_id",
        "reference", "delivery_name", "charge_description", "charge",
        F.col("_p.calculated").alias("calculated"), F.col("_p.rate_matched").alias("rate_matched"),
        "tor_matched", "route_matched", F.col("tor_source").alias("source"),
        F.col("tor_dest").alias("destination"), F.lit("").alias("description"),
        F.coalesce(F.when(F.col("charge").isNull(), F.lit("CHARGE_UNREADABLE")),
                   F.when(~F.col("_p.rate_matched"), F.lit("CHARGE_TEXT_UNPRICED")),
                   _order_issue()).alias("issue"))


def audit_consignments(lines: DataFrame, headers: DataFrame, card: DataFrame, orders: DataFrame,
                       tariff: dict[str, tuple[int, int]] = CARTON_TARIFF) -> DataFrame:
    """Price pallets and cartons from the store card and match the transfer order.

    The upper-cased suburb is looked up in the card by containment: one hit
    prices the line, none leaves it unrated, several rate it at 0. No fuel
    is added to the re-priced amount.
    """
    base = _with_invoice(lines, headers).withColumn("_s", F.coalesce(F.upper("suburb"), F.lit("")))
    hits = store_card_hits(base.select(F.col("_s").alias("s")).distinct(), card)
    priced = base.join(hits, base._s == hits.s, "left").drop("s")
    one = F.col("hits") == 1
    priced = (priced
              .withColumn("rate_matched", F.col("hits") >= 1)
              .withColumn("zone", F.when(one, F.col("zone")).otherwise(F.lit("")))
              .withColumn("pallet_calculated",
                          F.when(one, (F.col("pallet_count") * F.col("pallet_rate")).cast(MONEY))
                          .otherwise(F.lit(0).cast(MONEY)))
              .withColumn("carton_calculated",
                          F.when(one, carton_price(F.col("zone"), F.col("carton_count"), tariff))
                          .otherwise(F.lit(0).cast(MONEY))))
    matched = match_orders(priced, F.col("reference"), orders, F.col("_s"))
    issue = F.coalesce(
        F.when(F.col("hits") == 0, F.lit("STORE_NOT_ON_CARD")),
        F.when(F.col("hits") > 1, F.lit("STORE_AMBIGUOUS")),
        F.when(F.col("pallet_calculated").isNull() | F.col("carton_calculated").isNull(),
               F.lit("COUNT_UNREADABLE")),
        _order_issue())
    return (matched.withColumn("invoice_type", F.lit(COLDCHAIN))
            .withColumn("source", F.col("tor_source")).withColumn("destination", F.col("tor_dest"))
            .withColumn("description", F.lit("")).withColumn("issue", issue).select(*CONSIGNMENT_COLUMNS))


def rated_linehaul(lines: DataFrame, headers: DataFrame, card: DataFrame) -> DataFrame:
    """Cleaned linehaul lines with their invoice, chargeable kilograms and the break of the rate card that fits.

    Lines whose figures are unreadable, and demurrage, have no kilograms and no break.
    """
    heads = headers.filter(F.col("invoice_id").isNotNull()).select("path", "invoice_id", "invoice_date")
    base = lines.join(heads, "path").withColumn(
        "_readable", F.col("amount_ok") & (F.col("is_demurrage") | F.col("measures_ok")))
    to_price = F.col("_readable") & ~F.col("is_demurrage")
    by_postcode = linehaul_card_by_postcode(card)
    kg = chargeable_kg(F.col("weight"), F.col("cube"))
    return (base.join(by_postcode, base.dest_postal_code == by_postcode.postcode, "left")
            .withColumn("_kg", F.when(to_price, kg))
            .withColumn("_break", F.when(to_price & F.col("breaks").isNotNull(),
                                         pick_break(F.col("breaks"), F.col("_kg"))))
            .withColumn("rate_matched", F.col("_break").isNotNull()))


def audit_linehaul(lines: DataFrame, headers: DataFrame, card: DataFrame, orders: DataFrame,
                   schedule: dict[int, str] = FUEL_SCHEDULE) -> DataFrame:
    """Price linehaul lines by weight break and postcode rate plus fuel.

    ``lines`` are cleaned lines with their raw text. Demurrage is accepted
    at its billed amount. Unreadable lines are neither priced nor matched.
    """
    priced = rated_linehaul(lines, headers, card)
    readable = F.col("_readable")
    pct = fuel_percent(F.month("invoice_date"), schedule)
    fuelled = F.round(F.col("_break.rate") * F.col("_kg") * (F.lit(1) + pct / F.lit(100)), 2).cast(MONEY)
    priced = priced.withColumn(
        "calculated",
        F.when(readable & F.col("is_demurrage"), F.col("excl_gst"))
        .when(F.col("rate_matched"), fuelled)
        .otherwise(F.lit(0).cast(MONEY)))
    matched = match_orders(priced, F.col("order_key"), orders, F.col("dest_zone"), eligible=readable)
    issue = F.coalesce(
        F.when(~F.col("amount_ok"), F.lit("AMOUNT_UNREADABLE")),
        F.when(~F.col("is_demurrage") & ~F.col("measures_ok"), F.lit("MEASURES_UNREADABLE")),
        F.when(~F.col("is_demurrage") & F.col("dest_postal_code").isNull(), F.lit("POSTCODE_UNREADABLE")),
        F.when(~F.col("is_demurrage") & F.col("breaks").isNull(), F.lit("POSTCODE_NOT_ON_CARD")),
        F.when(~F.col("is_demurrage") & ~F.col("rate_matched"), F.lit("WEIGHT_OUTSIDE_BREAKS")),
        _order_issue())
    return matched.select(
        F.lit(LINEHAUL).alias("invoice_type"), "invoice_id", "path", "line_no", "collection_date",
        "trip_code", "consignment_no", "origin", "destination", "dest_zone", "goods_description",
        "item_count", "weight", "cube", "excl_gst", "calculated", "rate_matched", "route_matched",
        "tor_matched", F.col("tor_source").alias("source_state"), F.col("tor_dest").alias("dest_state"),
        F.col("is_demurrage").alias("is_demurraged"),
        F.when(F.col("rate_matched"), F.col("dest_postal_code")).alias("dest_postal_code"),
        issue.alias("issue"))


def audit_parcels(lines: DataFrame, ranges: DataFrame, zones: DataFrame, rates: DataFrame,
                  report: DataFrame) -> DataFrame:
    """Price parcel lines by postcode area, zone and weight tier; match articles.

    Both postcodes map to areas (lowest area row wins); the area pair gives
    the zone, and the zone with the origin area gives the tax-inclusive and
    tax-exclusive rate rows. A line is rated only if it has both; with one of
    them, the other amount stays 0. A NULL origin postcode or a postcode in no
    area stops the line there.
    """
    areas = postcode_areas(ranges)
    from_area = areas.select(F.col("postcode").alias("_fpc"), F.col("area").alias("from_area"))
    to_area = areas.select(F.col("postcode").alias("_tpc"), F.col("area").alias("to_area"))
    z = zones.select(F.col("origin_area").alias("_zo"), F.col("dest_area").alias("_zd"),
                     "state_type", "lodgement")
    rate_struct = F.struct("tier_0_5", "tier_1", "tier_3", "tier_5", "base", "per_kg")
    incl = rates.filter(F.col("gst_inclusive") == 1).select(
        F.col("state_type").alias("_is"), F.col("lodgement").alias("_il"), F.col("origin_area").alias("_io"),
        rate_struct.alias("_incl"))
    excl = rates.filter(F.col("gst_inclusive") == 0).select(
        F.col("state_type").alias("_es"), F.col("lodgement").alias("_el"), F.col("origin_area").alias("_eo"),
        rate_struct.alias("_excl"))
    arts = unique_articles(report).select(F.col("awb").alias("_awb"),
                                          F.col("destination_postcode").alias("_art_pc"))

    has_from = F.col("from_postal_code").isNotNull()
    both_areas = has_from & F.col("from_area").isNotNull() & F.col("to_area").isNotNull()
    step = (lines
            .join(from_area, F.col("from_postal_code") == F.col("_fpc"), "left")
            .join(to_area, F.col("to_postal_code") == F.col("_tpc"), "left")
            .join(z, (F.col("from_area") == F.col("_zo")) & (F.col("to_area") == F.col("_zd")), "left")
            .join(incl, (F.col("state_type") == F.col("_is")) & (F.col("lodgement") == F.col("_il"))
                  & (F.col("from_area") == F.col("_io")), "left")
            .join(excl, (F.col("state_type") == F.col("_es")) & (F.col("lodgement") == F.col("_el"))
                  & (F.col("from_area") == F.col("_eo")), "left")
            .join(arts, F.when(both_areas, F.col("article_id")) == F.col("_awb"), "left"))
    zoned = both_areas & F.col("_zo").isNotNull()
    rated = zoned & F.col("_incl").isNotNull() & F.col("_excl").isNotNull()
    zero = F.lit(0).cast(MONEY)
    article = both_areas & F.col("_awb").isNotNull()
    description = (F.when(~has_from, F.lit("FROM_POSTAL_CODE  is null"))
                   .when(both_areas & ~article, F.lit("Article Id not found"))
                   .otherwise(F.lit("")))
    issue = F.coalesce(
        F.when(~has_from, F.lit("FROM_POSTCODE_MISSING")),
        F.when(F.col("from_area").isNull() | F.col("to_area").isNull(), F.lit("POSTCODE_NO_AREA")),
        F.when(F.col("_zo").isNull(), F.lit("ZONE_NOT_FOUND")),
        F.when(~rated, F.lit("RATE_NOT_FOUND")),
        F.when(~article, F.lit("ARTICLE_NOT_FOUND")))
    return step.select(
        F.lit(PARCEL).alias("invoice_type"), "invoice_id", "path", "row_no", "customer", "region",
        "from_state", "to_state", "from_postal_code", "to_postal_code", "amt_incl_tax", "amt_excl_tax",
        "consignment_id", "article_id", "billing_date", "billed_weight",
        F.when(zoned & F.col("_incl").isNotNull(), parcel_price(F.col("billed_weight"), F.col("_incl")))
        .otherwise(zero).alias("calculated_amt_incl_tax"),
        F.when(zoned & F.col("_excl").isNotNull(), parcel_price(F.col("billed_weight"), F.col("_excl")))
        .otherwise(zero).alias("calculated_amt_excl_tax"),
        description.alias("description"),
        article.alias("article_id_matched"),
        (article & F.coalesce(F.col("_art_pc") == F.col("to_postal_code"), F.lit(False))).alias("route_matched"),
        (~has_from | rated).alias("rate_matched"),
        issue.alias("issue"))
