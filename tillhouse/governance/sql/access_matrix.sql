-- uses: reader_rights
SELECT user_email, country, list_contains(countries, country) AS mapped, mapped OR sees_all_countries AS rows_visible,
       sees_pii AS pii_visible, sees_names AS names_visible
FROM (SELECT *, unnest(['USA', 'Canada', 'Mexico']) AS country FROM reader_rights WHERE known)
