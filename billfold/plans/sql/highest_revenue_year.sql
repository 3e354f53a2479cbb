SELECT billing_year, revenue FROM @revenue_by_year WHERE is_best
