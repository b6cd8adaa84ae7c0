-- Every run event with its state or its count of rows, if it has one.
SELECT job_id, event_id, event_ts, event_type, body,
       if(event_type = 'pipeline_state_change', body ->> '$.pipeline_state_change.state', NULL) AS state,
       if(event_type = 'flow_progress',
          try_cast(regexp_extract(body ->> '$.flow_progress.metrics.num_output_rows', '^[+-]?\d+$') AS BIGINT),
          NULL) AS written
FROM (SELECT *, CASE WHEN json_valid(details) THEN details END AS body FROM run_events)
