-- Complete raw lines (at least 85 comma-separated fields and 85 characters) with all their fields.
SELECT src_file, line_no, string_split(value, ',') AS fields
FROM log_lines
WHERE value IS NOT NULL AND len(string_split(value, ',')) >= 85 AND length(value) >= 85
