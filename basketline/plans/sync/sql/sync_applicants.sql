WITH choices AS (
    SELECT
        account_id, try_cast(file_text AS json)->'timestamped_exports' AS entries,
        if((entries->>'$[0].state') = 'finished',
            entries->>'$[0].file_url', entries->>'$[1].file_url') AS file_path
    FROM landed_files
    WHERE landed_files.file_path = 'exports/manifest.json'
), tokens AS (
    -- A token is a cell together with the comma or line ending after it.
    SELECT account_id, generate_subscripts(found, 1) AS place, unnest(found) AS token
    FROM (
        SELECT account_id, regexp_extract_all(
            file_text || e'\n', '("([^"]|"")*"|[^,\n]*?)(,|\r?\n)') AS found
        FROM choices JOIN landed_files USING (account_id, file_path))
), cells AS (
    SELECT
        account_id, place, regexp_replace(token, '(,|\r?\n)$', '') AS raw,
        if(raw LIKE '"%"', replace(raw[2:-2], '""', '"'), raw) AS text,
        count(*) FILTER (suffix(token, e'\n')) OVER (
            PARTITION BY account_id ORDER BY place
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS record_no
    FROM tokens
), records AS (
    SELECT account_id, record_no, list(
        CASE
            WHEN text IN ('', 'NA', 'N/A', 'null') THEN NULL
            WHEN text IN ('Barcelona ', 'BCN', 'barcelona') THEN 'Barcelona'
            WHEN text IN ('madrid', 'MAD', 'MADRID', 'MADRID ', 'Madrid ') THEN 'Madrid'
            WHEN text IN ('Malaga', 'Malaga ') THEN 'Málaga'
            WHEN text = 'VALENCIA' THEN 'Valencia'
            WHEN text = 'Bilbao ' THEN 'Bilbao'
            WHEN text = 'sevilla' THEN 'Sevilla'
            WHEN text IN ('adwords', 'GoogleAdword') THEN 'Google'
            WHEN text = 'Instagram' THEN 'Facebook'
            ELSE text
        END ORDER BY place) AS cell
    FROM cells
    GROUP BY account_id, record_no
    HAVING count(*) > 1 OR max(raw) <> ''
)
SELECT
    account_id,
    cell[list_position(header, 'id')] AS id,
    cell[list_position(header, 'name')] AS name,
    cell[list_position(header, 'city')] AS city,
    cell[list_position(header, 'Utm source')] AS utm_source,
    cell[list_position(header, 'Como conocido')] AS como_conocido,
    ifnull(utm_source, como_conocido) AS source
FROM records
JOIN (SELECT account_id, cell AS header FROM records WHERE record_no = 0) USING (account_id)
WHERE record_no > 0 AND list_has_all(header, ['id', 'name', 'city', 'Utm source', 'Como conocido'])
