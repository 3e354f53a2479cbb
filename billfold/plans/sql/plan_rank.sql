SELECT plan, count(*) AS count, plan_rank FROM @dated_invoices GROUP BY ALL
