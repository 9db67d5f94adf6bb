-- Of each key's rows in `candidates`, that with the fewest nulls, and then the smallest.
SELECT * EXCLUDE (id, filled)
FROM (SELECT *, list_count([UNPACK(COLUMNS(*)::VARCHAR)]) AS filled FROM candidates) c
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY filled DESC, c) = 1
