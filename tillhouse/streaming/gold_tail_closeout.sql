-- The job estimates unique_customers.
SELECT * EXCLUDE (is_closed), if(is_closed, 'stream', 'closeout') AS written_by
FROM ${message_windows}
