"""Streaming intake, the decision stream and stored runs: equal to batch, safe to restart and replay."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest

from freightcheck.plans import jobs
from freightcheck.plans.context import AuditPlan
from freightcheck.streaming import status
from freightcheck.streaming.status import streamed_statuses

REGISTER_COLUMNS = ["invoice_path", "invoice_type", "invoice_id", "total", "uploaded_at", "vendor", "status"]


def _rows(df, cols):
    return Counter(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_decision_stream_matches_batch(spark, sf0001):
    cols = ["invoice_path", "invoice_type", "invoice_id", "status", "status_updated_at"]
    assert _rows(streamed_statuses(spark, sf0001), cols) == _rows(jobs.invoice_status_apply(spark, sf0001), cols)


def test_decision_stream_extracts_each_document_once(spark, sf0001, monkeypatch):
    plans = []
    monkeypatch.setattr(status, "AuditPlan", lambda *args, **kw: plans.append(AuditPlan(*args, **kw)) or plans[-1])
    streamed_statuses(spark, sf0001)
    files = " ".join(plans[0].registered.inputFiles())
    assert files and "sheet_rows" not in files and "ocr_pages" not in files
