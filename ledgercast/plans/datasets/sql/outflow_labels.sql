-- uses: monthly_flows
SELECT now.account_id, now.reference_month AS event_timestamp, later.outflow_amount AS next_month_outflow
FROM monthly_flows now
JOIN monthly_flows later ON later.account_id = now.account_id AND later.reference_month = last_day(now.reference_month + 1)
