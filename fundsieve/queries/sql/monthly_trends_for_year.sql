SELECT * FROM ${monthly_totals} WHERE year(month) = 2024
