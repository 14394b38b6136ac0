-- Distinct stages reached per carrier and invoice number.
SELECT DISTINCT invoice_type, invoice_id, stage FROM invoice_stage_log log
