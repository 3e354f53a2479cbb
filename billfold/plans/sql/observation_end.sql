SELECT max(time_index) AS end_time FROM @dated_invoices
