SELECT coalesce(sum(bill_due), 0)::DECIMAL(28, 2) AS revenue FROM invoices
