SELECT calendar_date, source_file FROM calendar_days
