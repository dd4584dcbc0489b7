-- Every non-empty line of every file, with its cells as text and as each type that they fit.
WITH numbered AS (
    SELECT
        account_id, file_path, make_timestamp(epoch_us(run_at)) AS run_at,
        generate_subscripts(lines, 1)::int AS line_no, unnest(lines) AS line_text,
        if(file_path ^@ 'email/', '|', ',') AS separator
    FROM (SELECT *, split(replace(file_text, e'\r\n', e'\n'), e'\n') AS lines FROM landed_files)
    WHERE NOT suffix(file_path, '/')
), cut AS (
    SELECT *, if(separator = ',',
        regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^,]*),', 1),
        regexp_extract_all(line_text || '|', '("([^"]|"")*"|[^|]*)[|]', 1)) AS raw
    FROM numbered
    WHERE line_text <> ''
)
SELECT
    * EXCLUDE (separator, raw),
    [nullif(if(c LIKE '"%"', replace(c[2:-2], '""', '"'), c), '') FOR c IN raw] AS cell,
    [if(regexp_full_match(c, '\d{4}-\d\d-\d\d') AND c > '0001', try_cast(c AS date), NULL)
        FOR c IN cell] AS dates,
    [if(regexp_full_match(c, '\d{1,18}'), try_cast(c AS bigint), NULL) FOR c IN cell] AS counts,
    [if(regexp_full_match(c, '\d{1,12}(\.\d\d?)?'), try_cast(c AS decimal(18, 2)), NULL)
        FOR c IN cell] AS amounts
FROM cut
