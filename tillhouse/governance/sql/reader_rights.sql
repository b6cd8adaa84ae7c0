-- Every reader who has a grant or is shown by a report, with what they hold and are exempt from.
SELECT user_email, count(grant_kind) > 0 AS known,
       coalesce(list(grant_value) FILTER (grant_kind = 'country'), []) AS countries,
       coalesce(list(grant_value) FILTER (grant_kind = 'region'), []) AS regions,
       coalesce(list(grant_value) FILTER (grant_kind = 'group'), []) AS teams,
       list_has_any(teams, ['Admin', 'Data_Compliance', 'pipeline_service_principals']) AS sees_pii,
       list_has_any(teams, ['Admin', 'Data_Compliance']) AS sees_names,
       list_has_any(teams, ['Admin', 'pipeline_service_principals']) AS sees_all_countries,
       list_has_any(teams, ['Admin']) AS sees_all_regions
FROM (
    SELECT * FROM reader_grants
    UNION ALL BY NAME
    SELECT unnest(['admin', 'etl', 'compliance', 'ca', 'manager', 'nobody']) || '@example.com' AS user_email
)
GROUP BY user_email
