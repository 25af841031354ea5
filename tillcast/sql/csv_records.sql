-- uses: csv_lines
SELECT
    origin, file_key, record.line_no,
    head.fields AS header,
    record.fields,
    NOT record.is_closed OR len(record.fields) <> len(head.fields) AS is_broken
FROM csv_lines record
JOIN csv_lines head USING (origin, file_key)
WHERE head.line_no = 1 AND record.line_no > 1
