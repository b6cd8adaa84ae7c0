-- uses: row_filter_by_tag
SELECT * EXCLUDE (user_email) FROM row_filter_by_tag WHERE user_email = 'ca@example.com'
