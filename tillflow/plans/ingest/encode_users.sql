SELECT seq,
    concat_ws(',', id, coalesce(first_name, 'null'), coalesce(last_name, 'null'),
        coalesce(email, 'null'), coalesce(gender, 'null'), coalesce(ip_address, 'null'),
        coalesce(address, 'null')) AS message
FROM user_rows
WHERE NOT contains(concat(first_name, last_name, email, gender, ip_address, address), ',')
