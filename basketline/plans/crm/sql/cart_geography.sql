-- uses: customer_carts, clean_postal_codes
WITH placed AS (
    SELECT
        c.id AS cart_id, c.user_id,
        ifnull(address.area_name, home.area_name) AS area,
        coalesce(MAP {'ES': 'Spain', 'RO': 'Romani', 'HU': 'Hungary'}[area], cleaned.country, '')
            AS land,
        ifnull(address.postal_code, home.postal_code) AS raw,
        if(regexp_full_match(raw, ' *[0-9]{1,9} *'), try_cast(raw AS bigint), NULL) AS number,
        CASE
            WHEN land NOT IN ('Spain', 'España', 'Romania') THEN raw
            WHEN land = 'Romania' THEN printf('%06d', number % 1000000)
            WHEN number BETWEEN 1000 AND 99999 THEN printf('%05d', number)
        END AS code
    FROM customer_carts c
    JOIN app_users u ON u.id = c.user_id
    LEFT JOIN postalcodes address ON address.id = c.postalcode_id
    LEFT JOIN clean_postal_codes cleaned ON cleaned.id = c.postalcode_id
    LEFT JOIN postalcodes home ON home.id = u.postalcode_id
)
SELECT
    cart_id, user_id, if(area = 'Cluj', 'Bucharest', area) AS city, land AS country,
    code AS postal_code,
    (code IN (SELECT unnest(postal_codes) FROM shops WHERE is_active = 1)) IS TRUE AS serviceable
FROM placed
