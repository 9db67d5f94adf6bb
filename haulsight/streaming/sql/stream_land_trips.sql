-- uses: trip_messages
SELECT *, year(trip_date)::INT AS year, month(trip_date)::INT AS month FROM trip_messages
