WITH placed AS (
    SELECT
        p.id, p.city, p.postal_code AS raw,
        coalesce(
            p.country,
            (SELECT min(if(o.city = 'Bucharest', 'Romania', replace(o.country, 'España', 'Spain')))
             FROM postalcodes o
             WHERE o.city = p.city AND o.country NOT IN ('Singapur', 'Estados Unidos')),
            '') AS country,
        if(regexp_full_match(raw, ' *[0-9]{1,9} *'), try_cast(raw AS bigint), NULL) AS number
    FROM postalcodes p
)
SELECT
    id, city, country,
    CASE
        WHEN country NOT IN ('Spain', 'España', 'Romania') THEN raw
        WHEN country = 'Romania' THEN printf('%06d', number % 1000000)
        WHEN number BETWEEN 1000 AND 99999 THEN printf('%05d', number)
    END AS postal_code
FROM placed
