"""Reading the audit input tables.

Every input is one Parquet table per name under a base folder. Review
decisions may be delivered twice and are reduced to one row per update where
they are used; decoded sheets and OCR pages hold every row once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = (
    "sheet_rows", "ocr_pages", "landing_files", "transfer_orders",
    "status_updates", "stores", "depots", "rate_card_sheets",
)


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def sheet(rows: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Rows of one named sheet; the filters are pushed to the Parquet scan.

    The decoder writes every sheet row once, so the rows need no shuffle.
    """
    out = rows.filter(rows.sheet == name)
    if path is not None:
        out = out.filter(out.path == path)
    return out
