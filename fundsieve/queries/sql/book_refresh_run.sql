WITH raised AS (
  FROM ${screen_feed_to_alerts} ANTI JOIN aml_alerts USING (transaction_id)
), refreshed_queue AS (
  SELECT * EXCLUDE (update_count) FROM ${merge_alert_updates} UNION ALL BY NAME FROM raised
), refreshed_transactions AS (
  SELECT * EXCLUDE (origin) FROM ${upsert_feed_transactions}
), refreshed AS (
  WITH bank_transactions AS (FROM refreshed_transactions), aml_alerts AS (FROM refreshed_queue)
  FROM ${customer_risk_scores}
), previous AS (
  SELECT customer_id, composite_risk_score AS previous_score, risk_tier AS previous_tier
  FROM ${customer_risk_scores}
)
SELECT customer_id, total_txns, flagged_txns, hrc_txn_count, escalations, composite_risk_score,
       risk_tier, previous_score, previous_tier,
       coalesce(risk_tier <> previous_tier, false) AS tier_changed,
       (SELECT count(*) FROM raised WHERE customer_id = refreshed.customer_id) AS new_alerts,
       (
         SELECT count(*) FROM refreshed_queue
         WHERE customer_id = refreshed.customer_id AND status = 'Under Review'
       ) AS open_alerts
FROM refreshed JOIN previous USING (customer_id)
