-- uses: file_headers
SELECT delivery_id, file_name,
    coalesce(array_to_string(missing, ','), '') AS missing_columns,
    coalesce(array_to_string(list_sort(list_distinct(extra)), ','), '') AS extra_columns,
    places <> list_sort(places) AS reordered,
    names <> lag(names) OVER (PARTITION BY file_name ORDER BY delivery_id) AS changed
FROM (
    SELECT *,
        [name FOR name IN names IF NOT list_contains(required, name)] AS extra,
        [list_position(names, name) FOR name IN required IF list_contains(names, name)] AS places
    FROM file_headers
)
