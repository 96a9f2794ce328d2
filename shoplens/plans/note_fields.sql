SELECT f[1] AS id, f[2] AS name, f[3] AS type, f[4] AS introduce
FROM (SELECT string_split(value, ',') AS f FROM note_lines) WHERE len(f) >= 4
