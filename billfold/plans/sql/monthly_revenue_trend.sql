WITH dated AS @dated_invoices,
months AS (
    SELECT unnest(range(min(time_index), max(time_index) + 1))::INT AS time_index FROM dated),
totals AS (
    SELECT time_index, coalesce(sum(bill_due), 0)::DECIMAL(28, 2) AS revenue,
        coalesce(sum(gst_amount), 0)::DECIMAL(28, 2) AS tax,
        count(DISTINCT customer_id) AS n_customers
    FROM months LEFT JOIN dated USING (time_index)
    GROUP BY time_index)
SELECT t.*, t.revenue::DOUBLE / nullif(t.n_customers, 0) AS revenue_per_customer,
    (t.revenue - m.revenue)::DOUBLE / nullif(m.revenue, 0)::DOUBLE AS month_growth,
    (t.revenue - y.revenue)::DOUBLE / nullif(y.revenue, 0)::DOUBLE AS year_growth,
    (sum(t.revenue) OVER (PARTITION BY (t.time_index - 1) // 12 ORDER BY t.time_index))
        ::DECIMAL(28, 2) AS revenue_to_date
FROM totals t
LEFT JOIN totals m ON m.time_index = t.time_index - 1
LEFT JOIN totals y ON y.time_index = t.time_index - 12
