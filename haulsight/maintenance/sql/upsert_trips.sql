-- uses: trip_rows, latest_trips
SELECT *, 'kept' AS origin FROM trip_rows ANTI JOIN latest_trips USING (trip_id)
UNION ALL
SELECT *, 'updated' FROM latest_trips SEMI JOIN trip_rows USING (trip_id)
UNION ALL
SELECT *, 'inserted' FROM latest_trips ANTI JOIN trip_rows USING (trip_id)
