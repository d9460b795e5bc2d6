SELECT file_name, count(*) AS n_lines,
    count(*) FILTER (kind = 'empty') AS n_empty,
    count(*) FILTER (kind = 'header') AS n_header,
    count(*) FILTER (kind = 'good') AS n_good,
    count(*) FILTER (kind = 'bad') AS n_bad,
    n_bad = 0 AND n_header = 1 AND bool_or(kind = 'header' AND line_no = 1) AS is_valid
FROM $classified_lines
GROUP BY file_name
