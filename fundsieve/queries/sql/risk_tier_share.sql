SELECT segment, risk_tier, customer_count, segment_share FROM ${risk_distribution}
