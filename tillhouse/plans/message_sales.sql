-- The messages that are sales.
SELECT * FROM ${decoded_messages} WHERE quantity > 0 AND total_amount > 0 AND isfinite(total_amount)
