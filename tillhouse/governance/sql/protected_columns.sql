-- One row that lists, as schema.table.column, the chain's own masked and filtered columns.
-- uses: governance_rollout
SELECT coalesce(list(name) FILTER (policy_name = 'pii_column_mask'), []) AS masked,
       coalesce(list(name) FILTER (policy_name = 'country_row_filter'), []) AS filtered
FROM (
    SELECT policy_name, concat_ws('.', schema_name, table_name, column_name) AS name
    FROM governance_rollout WHERE catalog_name = 'retail'
)
