-- Five processing stages per registered invoice, a sixth when approved.
SELECT r.invoice_path, r.invoice_type, r.invoice_id, s.stage_no::INTEGER AS stage_no, s.stage
FROM invoice_register r JOIN invoice_status_apply c USING (invoice_path)
JOIN (VALUES (1, 'EXTRACTED'), (2, 'SUPPLIERMATCH'), (3, 'RATECARDMATCH'), (4, 'ORDERMATCH'), (5, 'READY'),
             (6, 'APPROVEDFORPAYMENT')) s(stage_no, stage)
  ON s.stage_no <= 5 OR c.status = 'APPROVED'
