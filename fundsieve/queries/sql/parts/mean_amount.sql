round(((1000 * sum(amount_cad))::HUGEINT // nullif(count(amount_cad), 0))::DECIMAL(30) * 0.001, 2)
  ::DECIMAL(18, 2)
