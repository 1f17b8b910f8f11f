-- uses: joined_hours
SELECT * EXCLUDE (fetched_at) FROM joined_hours
