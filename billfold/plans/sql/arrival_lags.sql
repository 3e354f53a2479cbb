SELECT *, sum(n_invoices) OVER (ORDER BY months_late) / sum(n_invoices) OVER () AS share_arrived
FROM (
    SELECT (year(received_at) * 12 + month(received_at) - time_index)::INT AS months_late,
        count(*) AS n_invoices, coalesce(sum(bill_due), 0)::DECIMAL(28, 2) AS revenue
    FROM @dated_invoices
    WHERE time_index IS NOT NULL
    GROUP BY months_late)
