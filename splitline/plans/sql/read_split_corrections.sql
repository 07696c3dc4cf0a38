-- uses: correction_lines
SELECT * EXCLUDE (file_name, line_no) FROM correction_lines
