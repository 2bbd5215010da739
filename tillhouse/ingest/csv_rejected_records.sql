SELECT file_id, record_no, if(missing IS NULL, 'bad_number', 'bad_header') AS reason, bad_field,
    record_text
FROM ${judged_records}
WHERE bad_field IS NOT NULL
