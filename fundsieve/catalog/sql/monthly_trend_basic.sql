-- The monthly trend without the rolling rate.
SELECT * EXCEPT (rolling_3m_flag_rate)
FROM full_form
