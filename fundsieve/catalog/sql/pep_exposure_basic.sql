-- Politically exposed customers without the mean amount or the number of countries.
SELECT * EXCEPT (avg_transaction_cad, distinct_countries)
FROM full_form
