-- Each billing year as text, and 'all'.
SELECT billing_year::VARCHAR AS period FROM @dated_invoices WHERE billing_year IS NOT NULL
UNION SELECT 'all'
