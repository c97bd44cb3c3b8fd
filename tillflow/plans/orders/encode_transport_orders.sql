SELECT concat_ws(',', uid, coalesce(address, 'null'), coalesce(product, 'null'),
        regexp_replace(strftime(greatest(u.arrived_at, p.arrived_at), '%Y-%m-%dT%H:%M:%S.%fZ'),
            '(\.000000|000)Z$', 'Z')
    ) AS message
FROM user_rows u
JOIN purchase_rows p ON id = uid
WHERE NOT contains(concat(address, product), ',')
