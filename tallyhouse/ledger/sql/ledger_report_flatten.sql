-- The staged lines of the latest answer to each request.
-- uses: report_lines
SELECT * EXCLUDE (asked_id, asked_day) FROM report_lines
