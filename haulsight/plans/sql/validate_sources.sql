-- uses: column_profile, source_columns, valid_ranges, range_violations, orphan_keys
WITH findings(name, offenders, wording) AS (
    SELECT 'stg_' || table_name || '.' || column_name || ': null values', null_count,
        null_count || ' nulls found'
    FROM column_profile WHERE null_count > 0
    UNION ALL
    SELECT 'stg_' || table_name || ': no nulls', 0, ''
    FROM column_profile GROUP BY table_name HAVING max(null_count) = 0
    UNION ALL
    SELECT 'stg_' || table_name || ': duplicate ' || column_name || 's',
        row_count - distinct_count, (row_count - distinct_count) || ' duplicates'
    FROM column_profile JOIN source_columns USING (column_name)
    WHERE table_name = source AND place = 1 AND source <> 'environment'
    UNION ALL
    SELECT format('stg_{}.{}: range [{}, {}]', source, column_name, low, high), count(side),
        format('{:,} rows ({:.1f}%)', count(side), 100 * count(side) / row_count)
    FROM valid_ranges
    JOIN column_profile USING (column_name)
    LEFT JOIN range_violations USING (column_name)
    GROUP BY source, column_name, low, high, row_count
    UNION ALL
    SELECT format('stg_{}.{} → stg_{}', child_table, child_column, parent_table),
        coalesce(sum(orphan_rows), 0), format('{:,} orphan rows', sum(orphan_rows)::BIGINT)
    FROM (VALUES
        ('trips', 'driver_id', 'drivers'), ('trips', 'vehicle_id', 'vehicles'),
        ('environment', 'trip_id', 'trips'), ('incidents', 'trip_id', 'trips')
    ) AS links(child_table, child_column, parent_table)
    LEFT JOIN orphan_keys USING (child_table, child_column, parent_table)
    GROUP BY child_table, child_column, parent_table
)
SELECT name AS "check",
    if(offenders = 0, 'PASS', 'FAIL') AS status,
    if(offenders = 0, '', wording) AS detail
FROM findings
