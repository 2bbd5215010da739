-- Without the job's clock.
SELECT * FROM ${decoded_messages}
