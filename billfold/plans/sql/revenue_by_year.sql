SELECT *,
    row_number() OVER (ORDER BY revenue DESC, billing_year) = 1 AS is_best,
    row_number() OVER (ORDER BY auto_revenue DESC, billing_year) = 1 AS is_auto_best
FROM (
    SELECT billing_year, count(*) AS n_invoices,
        coalesce(sum(bill_due), 0)::DECIMAL(28, 2) AS revenue,
        coalesce(sum(gst_amount), 0)::DECIMAL(28, 2) AS auto_revenue
    FROM @dated_invoices
    WHERE billing_year IS NOT NULL
    GROUP BY billing_year)
