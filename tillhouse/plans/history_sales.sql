-- The rows of the history that are sales.
SELECT * FROM ${dated_history} WHERE quantity > 0 AND total_amount > 0 AND isfinite(total_amount)
