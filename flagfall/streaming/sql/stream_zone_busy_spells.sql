WITH starts AS (
    SELECT pu_location_id, tpep_pickup_datetime AS spell_start
    FROM trips
    QUALIFY coalesce(
        epoch_us(spell_start) - lag(epoch_us(spell_start)) OVER (PARTITION BY pu_location_id ORDER BY spell_start)
            > 1800000000,
        true
    )
)
SELECT starts.*, max(tpep_pickup_datetime) AS spell_end, count(*) AS total_trips, sum(total_amount) AS total_revenue
FROM trips ASOF JOIN starts ON trips.pu_location_id = starts.pu_location_id AND tpep_pickup_datetime >= spell_start
GROUP BY ALL
