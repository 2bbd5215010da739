-- Without the three figures of the pace, which are the job's own choice.
SELECT layer, country, count(order_id) AS order_count, sum(quantity)::BIGINT AS units
FROM (SELECT *, unnest(['bronze', 'silver', 'gold']) AS layer FROM ${decoded_messages})
WHERE layer = 'bronze' OR (quantity > 0 AND total_amount > 0)
GROUP BY layer, country
