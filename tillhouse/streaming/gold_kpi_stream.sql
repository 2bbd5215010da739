-- The job estimates unique_customers.
SELECT * EXCLUDE (is_closed) FROM ${message_windows} WHERE is_closed
