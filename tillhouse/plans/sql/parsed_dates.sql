-- Every readable date text with its instant. A text without a zone is in UTC.
-- uses: raw_dates, decoded_messages
SELECT raw_date, try_cast(
    part.day || ' ' || coalesce(nullif(part.time, ''), '00:00:00') || coalesce(nullif(part.zone, ''), 'Z')
    AS TIMESTAMPTZ
) AS parsed_at
FROM (
    SELECT raw_date, regexp_extract(
        raw_date,
        '^\s*(\d{4}-\d\d-\d\d)(?:[ T]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)(Z|[+-]\d\d:\d\d)?)?\s*$',
        ['day', 'time', 'zone']
    ) AS part
    FROM (SELECT raw_date FROM raw_dates UNION SELECT stock_date FROM decoded_messages)
)
WHERE parsed_at IS NOT NULL
