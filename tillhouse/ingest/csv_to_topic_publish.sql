SELECT * EXCLUDE (record_text, missing, bad_field) FROM ${judged_records} WHERE bad_field IS NULL
