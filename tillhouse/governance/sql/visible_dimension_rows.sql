-- uses: filtered_dimension_rows, reader_rights
SELECT user_email, known, sees_pii, table_name, id, country
FROM filtered_dimension_rows
JOIN reader_rights ON sees_all_countries OR (list_count(tested) = len(tested) AND list_has_all(countries, tested))
