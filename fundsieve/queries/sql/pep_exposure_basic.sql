SELECT * EXCLUDE (avg_transaction_cad, distinct_countries) FROM ${pep_exposure}
