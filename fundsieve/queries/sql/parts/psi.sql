sum((current_share - baseline_share) * ln(current_share / baseline_share))
