-- uses: parsed_events
SELECT job_id, run_no, min(event_ts) AS start_time, max(event_ts) FILTER (final) AS end_time,
       coalesce(last(state ORDER BY event_ts, event_id) FILTER (final), 'UNFINISHED') AS execution_status,
       (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS duration_seconds,
       coalesce(sum(written), 0)::BIGINT AS rows_written
FROM (
    SELECT *, state IN ('COMPLETED', 'FAILED') AS final,
           (count(*) FILTER (state = 'INITIALIZING') OVER (PARTITION BY job_id ORDER BY event_ts, event_id))::INTEGER
               AS run_no
    FROM parsed_events
)
WHERE run_no > 0
GROUP BY job_id, run_no
