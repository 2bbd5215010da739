SELECT (row_number() OVER (ORDER BY count(*) DESC, category))::INTEGER AS rank_no, category,
    count(*) AS gold_rows
FROM ${gold_latest_rows}
WHERE category IS NOT NULL
GROUP BY category
QUALIFY rank_no <= 10
