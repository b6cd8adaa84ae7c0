-- uses: parsed_events
SELECT job_id, job_id || '_dlt_run' AS task_name,
       coalesce(last(state ORDER BY event_ts, event_id) FILTER (state IN ('COMPLETED', 'FAILED')), 'SUCCESS')
           AS execution_status,
       coalesce(max(event_ts) FILTER (state = 'INITIALIZING'), TIMESTAMPTZ '2025-01-15 00:00:00Z') AS start_time,
       (epoch_us(TIMESTAMPTZ '2025-01-15 00:00:00Z') - epoch_us(start_time)) / 1e6 AS duration_seconds,
       coalesce(sum(written), 0)::BIGINT AS records_processed, 0::BIGINT AS records_failed
FROM parsed_events
GROUP BY job_id
