-- Without the job's clock.
WITH marked AS (
    SELECT file_id, record_no, judged.record_no IS NOT NULL AND bad_field IS NULL AS is_sent,
        bad_field IS NOT NULL AS is_rejected
    FROM export_records LEFT JOIN ${judged_records} AS judged USING (file_id, record_no)
), counted AS (
    SELECT file_id, record_no, is_sent,
        (sum(is_sent::INTEGER) OVER so_far)::BIGINT AS sent_count,
        (sum(is_rejected::INTEGER) OVER so_far)::BIGINT AS rejected_count,
        lead(record_no) OVER so_far IS NULL AS is_last
    FROM marked
    WINDOW so_far AS (PARTITION BY file_id ORDER BY record_no)
)
SELECT file_id, 'progress' AS event, sent_count, record_no, rejected_count
FROM counted WHERE is_sent AND sent_count % 100 = 0
UNION ALL
SELECT file_id, 'finished', sent_count, record_no, rejected_count FROM counted WHERE is_last
