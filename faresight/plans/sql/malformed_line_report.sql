-- Per landed file: data lines after the header, ignored blank lines, and data lines of the wrong width.
WITH counted AS (
  SELECT file_path, line_no, line, trim(line) = '' AS blank,
    length(regexp_replace(line, '"[^"]*"', '', 'g'))
      - length(replace(regexp_replace(line, '"[^"]*"', '', 'g'), ',', '')) + 1 AS fields
  FROM landing_lines
), headed AS (
  SELECT c.*, h.fields AS header_fields
  FROM counted c LEFT JOIN (SELECT file_path, fields FROM counted WHERE line_no = 1) h USING (file_path)
)
SELECT file_path,
  count(*) FILTER (WHERE line_no > 1 AND NOT blank) AS data_lines,
  count(*) FILTER (WHERE line_no > 1 AND blank) AS blank_lines,
  count(*) FILTER (WHERE line_no > 1 AND NOT blank AND (header_fields IS NULL OR fields <> header_fields)) AS malformed
FROM headed GROUP BY file_path
