"""Tables, form fields and linehaul lines from OCR output.

Input is ``ocr_pages(path, page, blocks)``: one row per page holding the
page's block graph. Blocks are exploded into a table of their own, and the
graph's id references (table to cell, cell to word, key to value) become
equi-joins on (path, page, id). Ids are unique within a page, so these
joins spread evenly however large one document is, and every step stays in
generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightcheck.functions.cells import MONEY, QTY, digits_and_points, first_digits, is_blank, number
from freightcheck.functions.scan import number_rows

# Output columns of a linehaul charge table, in table order.
LINEHAUL_COLUMNS = ("collection_date", "trip_code", "consignment_no", "origin", "destination",
                    "dest_zone", "goods_description", "item_count", "weight", "cube", "excl_gst")
HEADER_MARKER = "Collection Date"
TOTAL_ROWS = 3
DEMURRAGE_MARKER = "WAIT"

# Form-field patterns of the linehaul invoice header, matched case-insensitively
# anywhere in the key text, and the field each fills.
LINEHAUL_HEADER_PATTERNS = {
    "invoice_number": "Invoice Number",
    "invoice_date": "Invoice Date ",
    "account": "Account",
    "abn_number": "ABN Number ",
    "invoice_address": "Tax Invoice",
    "total": "GST Exclusive",
    "account_no": "Accounts: ",
    "due_date": "Due Date:",
    "bsb": "BSB: ",
}
OCR_DATE_FORMAT = "d MMM yyyy"
PAGE = ["path", "page"]


def _related(block: Column, kind: str) -> Column:
    """All ids of ``block``'s relationships of one type, in order."""
    rels = F.filter(F.coalesce(block, F.array()), lambda r: r["Type"] == kind)
    return F.flatten(F.transform(rels, lambda r: F.coalesce(r["Ids"], F.array().cast("array<string>"))))


def blocks_table(pages: DataFrame) -> DataFrame:
    """One row per block: path, page, pos (array order), id, type, text and links."""
    return (pages
            .select(*PAGE, F.posexplode("blocks").alias("pos", "b"))
            .select(*PAGE, "pos", F.col("b.Id").alias("id"), F.col("b.BlockType").alias("type"),
                    F.col("b.Text").alias("text"), F.col("b.SelectionStatus").alias("selection"),
                    F.col("b.RowIndex").alias("row_index"), F.col("b.ColumnIndex").alias("column_index"),
                    F.coalesce(F.array_contains("b.EntityTypes", "KEY"), F.lit(False)).alias("is_key"),
                    _related(F.col("b.Relationships"), "CHILD").alias("children"),
                    F.try_element_at(_related(F.col("b.Relationships"), "VALUE"), F.lit(-1)).alias("value_id")))


def _children(blocks: DataFrame, parent_types: list[str]) -> DataFrame:
    """Child links of blocks of the given types: parent id, child position, child id."""
    return (blocks.filter(F.col("type").isin(*parent_types))
            .select(*PAGE, F.col("id").alias("parent_id"),
                    F.posexplode("children").alias("child_pos", "child_id")))


def _joined_text(links: DataFrame, pieces: DataFrame, sep: str) -> DataFrame:
    """Per parent: the child pieces joined in child order, as ``text``, and without tick boxes, as ``words``."""
    return (links.join(pieces, (links.path == pieces.path) & (links.page == pieces.page)
                       & (links.child_id == pieces.id))
            .select(links.path, links.page, "parent_id", "child_pos", "piece", "type")
            .groupBy(*PAGE, "parent_id")
            .agg(F.array_sort(F.collect_list(F.struct("child_pos", "piece", "type"))).alias("p"))
            .select(*PAGE, "parent_id", F.array_join("p.piece", sep).alias("text"),
                    F.array_join(F.filter("p", lambda x: x["type"] == "WORD")["piece"], sep).alias("words")))


def _numbered(blocks: DataFrame, cond: Column, out: str) -> DataFrame:
    """Blocks meeting ``cond`` numbered from 1 per page in array order."""
    return (blocks.filter(cond)
            .withColumn(out, F.row_number().over(Window.partitionBy(*PAGE).orderBy("pos")).cast("int")))


def table_cells(pages: DataFrame, blocks: DataFrame | None = None) -> DataFrame:
    """Rows of every OCR table as arrays of cell text.

    ``table_no`` counts a page's TABLE blocks from 1; ``cells`` holds columns
    1 to the table's highest ColumnIndex, NULL where there is no cell. A
    cell's text is its words (or tick-box states) joined by one space; a
    cell without children gives ''. ``blocks`` may pass the pages' block
    table when it is already built.
    """
    blocks = blocks if blocks is not None else blocks_table(pages)
    pieces = (blocks.filter(F.col("type").isin("WORD", "SELECTION_ELEMENT"))
              .select(*PAGE, "id", "type", F.when(F.col("type") == "WORD", F.col("text"))
                      .otherwise(F.col("selection")).alias("piece")))
    cell_text = _joined_text(_children(blocks, ["CELL"]), pieces, " ")
    cells = (blocks.filter(F.col("type") == "CELL")
             .select(*PAGE, F.col("id").alias("cell_id"), "row_index", "column_index")
             .join(cell_text.drop("words").withColumnRenamed("parent_id", "cell_id"), [*PAGE, "cell_id"], "left")
             .withColumn("text", F.coalesce("text", F.lit(""))))
    tables = _numbered(blocks, F.col("type") == "TABLE", "table_no").select(
        *PAGE, F.col("id").alias("parent_id"), "table_no")
    in_table = (_children(blocks, ["TABLE"]).join(tables, [*PAGE, "parent_id"])
                .withColumnRenamed("child_id", "cell_id")
                .join(cells, [*PAGE, "cell_id"])
                .select(*PAGE, "table_no", "child_pos", "row_index", "column_index", "text"))
    width = Window.partitionBy(*PAGE, "table_no")
    rows = (in_table.withColumn("_width", F.max("column_index").over(width))
            .filter(F.col("row_index").isNotNull())
            .groupBy(*PAGE, "table_no", "row_index")
            .agg(F.max("_width").alias("_width"),
                 F.array_sort(F.collect_list(F.struct("column_index", "child_pos", "text"))).alias("_cells")))
    texts = F.transform(F.sequence(F.lit(1), F.greatest(F.col("_width"), F.lit(1))),
                        lambda j: F.get(F.filter("_cells", lambda g: g["column_index"] == j), 0)["text"])
    return rows.select(*PAGE, "table_no", F.col("row_index").cast("int").alias("row_index"),
                       F.when(F.coalesce(F.col("_width"), F.lit(0)) >= 1, texts)
                       .otherwise(F.array().cast("array<string>")).alias("cells"))


def key_values(pages: DataFrame, blocks: DataFrame | None = None) -> DataFrame:
    """Form fields of every page as ordered (key, value) text, duplicates kept.

    Each word is followed by one space; a ticked box in a value adds 'X '.
    The value is the block named by the key's last VALUE id; '' when there
    is none or it has no children.
    """
    blocks = blocks if blocks is not None else blocks_table(pages)
    is_word = F.col("type") == "WORD"
    pieces = (blocks.filter(is_word | ((F.col("type") == "SELECTION_ELEMENT") & (F.col("selection") == "SELECTED")))
              .select(*PAGE, "id", "type", F.when(is_word, F.concat("text", F.lit(" "))).otherwise("X ").alias("piece")))
    texts = _joined_text(_children(blocks, ["KEY_VALUE_SET"]), pieces, "")
    keys = _numbered(blocks, (F.col("type") == "KEY_VALUE_SET") & F.col("is_key"), "key_no") \
        .select(*PAGE, "key_no", F.col("id").alias("parent_id"), "value_id")
    # The blocks of both sides meet the texts in one join.
    sides = keys.select(*PAGE, "key_no", F.explode(F.array(
        F.struct(F.col("parent_id").alias("id"), F.lit(True).alias("names")),
        F.struct(F.col("value_id").alias("id"), F.lit(False).alias("names")))).alias("side"))
    return (sides.select(*PAGE, "key_no", F.col("side.id").alias("parent_id"), "side.names")
            .join(texts, [*PAGE, "parent_id"], "left").groupBy(*PAGE, "key_no")
            .agg(F.coalesce(F.max(F.when(F.col("names"), F.col("words"))), F.lit("")).alias("key"),
                 F.coalesce(F.max(F.when(~F.col("names"), F.col("text"))), F.lit("")).alias("value")))


def charge_tables(table_rows: DataFrame) -> DataFrame:
    """The paths in which the header row of a linehaul charge table was found."""
    return table_rows.filter(F.get(F.col("cells"), 0).contains(HEADER_MARKER)).select("path").distinct()


def linehaul_lines(table_rows: DataFrame) -> DataFrame:
    """Charge lines of every linehaul invoice from its stacked OCR tables.

    Tables are stacked per path in page, table and row order. Lines start
    after the first row whose first cell contains ``Collection Date``;
    repeated headers and the final three total rows are dropped. A path
    without a header yields nothing. Rows are numbered per page and offset
    by the counts of earlier pages, so no document is sorted in one task.
    """
    first = F.get(F.col("cells"), 0)
    pos = F.struct("page", "table_no", "row_index")
    header = (table_rows.filter(first.contains(HEADER_MARKER))
              .groupBy("path")
              .agg(F.min(pos).alias("_header_pos"), F.min_by(first, pos).alias("_header_first")))
    body = (table_rows.join(header, "path")
            .filter(pos > F.col("_header_pos"))
            .filter(~F.coalesce(first == F.col("_header_first"), F.lit(False))))
    numbered = number_rows(body, ["path"], "page", ["table_no", "row_index"], "line_no", "_rows")
    kept = numbered.filter(F.col("line_no") <= F.col("_rows") - TOTAL_ROWS)
    return kept.select("path", "line_no",
                       *[F.get(F.col("cells"), i).alias(name) for i, name in enumerate(LINEHAUL_COLUMNS)])


def _measure(text: Column) -> Column:
    return F.when(is_blank(text), F.lit(0).cast(QTY)).otherwise(number(text, QTY))


def typed_linehaul(lines: DataFrame) -> DataFrame:
    """Linehaul lines as stored text plus their typed values and readability flags.

    Amounts keep only digits and '.', so a credit's minus sign is lost.
    Blank amounts and measures count as 0; unreadable ones are NULL. The
    typed item_count, weight, cube and excl_gst replace the stored text.
    """
    amount = F.when(is_blank("excl_gst"), F.lit(0).cast(MONEY)).otherwise(
        F.round(digits_and_points("excl_gst").try_cast("decimal(30,8)"), 2).cast(MONEY))
    zone_code = F.get(F.split(F.col("dest_zone"), ","), 1)
    weight, cube = _measure(F.col("weight")), _measure(F.col("cube"))
    return lines.withColumns({
        "excl_gst": amount,
        "amount_ok": amount.isNotNull(),
        "item_count": _measure(F.col("item_count")),
        "weight": weight,
        "cube": cube,
        "measures_ok": weight.isNotNull() & cube.isNotNull(),
        "is_demurrage": F.coalesce(F.col("goods_description").contains(DEMURRAGE_MARKER), F.lit(False)),
        "dest_postal_code": F.trim(zone_code).try_cast("int"),
        "order_key": F.replace(F.col("consignment_no"), F.lit("PB"), F.lit("")),
    })


CLEAN_COLUMNS = ("path", "line_no", "excl_gst", "amount_ok", "item_count", "weight", "cube", "measures_ok",
                 "is_demurrage", "dest_postal_code", "order_key")


def clean_linehaul(lines: DataFrame) -> DataFrame:
    """Typed linehaul lines: cleaned amounts and measures, postcode, order key and flags."""
    return typed_linehaul(lines).select(*CLEAN_COLUMNS)


def linehaul_header(fields: DataFrame) -> DataFrame:
    """Header fields of every linehaul invoice from its form fields.

    For each pattern the value of the first matching key (page, then key
    order) is taken, else ''. Dates are read as ``d MMM yyyy``; the total
    keeps only digits and '.'.
    """
    order = F.struct("page", "key_no")
    lower_key = F.lower(F.col("key"))
    firsts = fields.groupBy("path").agg(*[
        F.min_by(F.col("value"), F.when(lower_key.contains(pattern.lower()), order)).alias(name)
        for name, pattern in LINEHAUL_HEADER_PATTERNS.items()])
    v = {name: F.coalesce(F.col(name), F.lit("")) for name in LINEHAUL_HEADER_PATTERNS}
    return firsts.select(
        "path",
        first_digits(v["invoice_number"]).alias("invoice_id"),
        F.try_to_date(F.trim(v["invoice_date"]), OCR_DATE_FORMAT).alias("invoice_date"),
        v["account"].alias("account"),
        v["abn_number"].alias("abn_number"),
        v["invoice_address"].alias("invoice_address"),
        digits_and_points(v["total"]).try_cast(MONEY).alias("total"),
        v["account_no"].alias("account_no"),
        F.try_to_date(F.trim(v["due_date"]), OCR_DATE_FORMAT).alias("due_date"),
        v["bsb"].alias("bsb"))


def with_remittance(headers: DataFrame, remittance: dict[str, str]) -> DataFrame:
    """Add the caller's constant remittance fields to the linehaul header."""
    out = headers
    for name, value in remittance.items():
        out = out.withColumn(name, F.lit(value))
    return out
