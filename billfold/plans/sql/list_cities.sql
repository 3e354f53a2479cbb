SELECT DISTINCT city FROM invoices WHERE city IS NOT NULL ORDER BY city
