WITH steps AS (
    SELECT customer_id, arg_max(city, invoice_id) AS to_city,
        lag(arg_max(city, invoice_id)) OVER (PARTITION BY customer_id ORDER BY time_index)
            AS from_city
    FROM @dated_invoices
    WHERE customer_id IS NOT NULL AND city IS NOT NULL AND time_index IS NOT NULL
    GROUP BY customer_id, time_index),
moves AS (
    SELECT from_city, to_city, count(*) AS n_moves, count(DISTINCT customer_id) AS n_customers
    FROM steps
    WHERE from_city <> to_city
    GROUP BY from_city, to_city)
SELECT a.*, a.n_moves - coalesce(b.n_moves, 0) AS net_moves
FROM moves a LEFT JOIN moves b ON a.from_city = b.to_city AND a.to_city = b.from_city
