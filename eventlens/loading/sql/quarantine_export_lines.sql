SELECT line_id, table_name, reason, payload FROM checked_lines WHERE reason IS NOT NULL
