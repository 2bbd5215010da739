WITH RECURSIVE contacts AS (
    SELECT DISTINCT customer_id, unnest([
        'mailto:' || nullif(nullif(lower(trim(customer_email, ' ')), ''), 'none@none.example'),
        'tel:' || nullif(regexp_replace(phone_number, '[^0-9]', '', 'g'), '')]) AS contact
    FROM order_deliveries WHERE customer_id <> ''
), reached (customer_id, member) AS (
    SELECT customer_id, customer_id FROM contacts
    UNION
    SELECT reached.customer_id, theirs.customer_id
    FROM reached
    JOIN contacts AS ours ON ours.customer_id = reached.member
    JOIN contacts AS theirs ON theirs.contact = ours.contact
)
SELECT customer_id, min(member) AS group_id, count(*) AS group_size
FROM reached
GROUP BY customer_id
