-- The first five lines of every landed file, unchanged.
SELECT file_path, line_no, line FROM landing_lines WHERE line_no <= 5
