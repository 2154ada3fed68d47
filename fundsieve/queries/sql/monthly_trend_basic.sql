SELECT * EXCLUDE (rolling_3m_flag_rate) FROM ${monthly_trend}
