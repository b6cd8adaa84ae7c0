-- uses: raw_dates, parsed_dates
SELECT feed, raw_date, parsed_at, count(*) AS row_count
FROM raw_dates LEFT JOIN parsed_dates USING (raw_date)
GROUP BY ALL
