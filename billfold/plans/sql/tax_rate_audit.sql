WITH judged AS (
    SELECT time_index, gst_amount::DECIMAL(28, 2) AS tax,
        round(usage_charges::DECIMAL(28, 2) * 0.18, 2) AS due,
        CASE WHEN abs(tax - due) <= 0.01 THEN 'full' WHEN abs(2 * tax - due) <= 0.02 THEN 'half'
             WHEN tax IN (18, 9) THEN 'rate' ELSE 'other' END AS finding
    FROM @dated_invoices
    WHERE time_index IS NOT NULL AND usage_charges IS NOT NULL AND gst_amount IS NOT NULL)
SELECT time_index, count(*) FILTER (finding = 'full') AS n_full,
    count(*) FILTER (finding = 'half') AS n_half,
    count(*) FILTER (finding = 'rate') AS n_rate_as_tax,
    count(*) FILTER (finding = 'other') AS n_other,
    coalesce(sum(due - tax) FILTER (finding IN ('half', 'rate')), 0)::DECIMAL(28, 2)
        AS tax_shortfall
FROM judged
GROUP BY time_index
