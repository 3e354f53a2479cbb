SELECT billing_month, count(*) AS count, month_num FROM @dated_invoices GROUP BY ALL
