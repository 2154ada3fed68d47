SELECT * EXCLUDE (posted_at), ${rule_reason} IS NOT NULL AS is_flagged, ${rule_reason} AS flag_reason
FROM txn_feed
