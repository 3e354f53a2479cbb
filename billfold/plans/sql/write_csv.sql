SELECT * EXCLUDE invoice_id FROM @export_invoices_csv
