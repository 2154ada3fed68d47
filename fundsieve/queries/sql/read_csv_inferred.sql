SELECT * REPLACE (
  nullif(customer_id, '') AS customer_id, nullif(segment, '') AS segment,
  nullif(country_of_origin, '') AS country_of_origin, nullif(risk_rating, '') AS risk_rating
)
FROM bank_customers
