"""Freight invoice audit on Spark.

Carrier invoices (cold-chain workbooks, linehaul OCR output and parcel
workbooks) are turned into typed line items, re-priced against rate cards,
matched to the retailer's transfer orders and order reports, flagged for
human review and summarised in per-invoice and dashboard reports.

Every job is a DataFrame transformation over many invoices at once:

* ``freightcheck.sources``   reading the input tables.
* ``freightcheck.functions`` column expressions shared by the operators
  (cell access, number and date parsing, money rounding, scans).
* ``freightcheck.operators`` extraction, rate cards, pricing, order matching,
  audits and review flags.
* ``freightcheck.plans``     named jobs over a folder of tables, reports and
  dashboards, the invoice register and the workflow log.
* ``freightcheck.streaming`` incremental intake of landed files and of review
  decisions with Structured Streaming.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
