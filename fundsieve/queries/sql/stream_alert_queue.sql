SELECT assigned_to, status, count(*) AS alert_count, coalesce(sum(amount_cad), 0) AS total_amount
FROM ${merge_alert_updates}
GROUP BY ALL
