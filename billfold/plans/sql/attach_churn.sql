FROM invoices LEFT JOIN @customer_churn USING (customer_id)
