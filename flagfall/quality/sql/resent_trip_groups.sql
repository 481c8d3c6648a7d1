WITH RECURSIVE records AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY pickup, dropoff, pu_location_id, do_location_id) AS id
    FROM (
        SELECT pu_location_id, do_location_id, tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff,
               count(*) AS n
        FROM trips GROUP BY ALL
    )
), links AS MATERIALIZED (
    SELECT a.id, b.id AS other
    FROM records a JOIN records b USING (pu_location_id, do_location_id)
    WHERE abs(epoch_us(a.pickup) - epoch_us(b.pickup)) <= 10000000
      AND abs(epoch_us(a.dropoff) - epoch_us(b.dropoff)) <= 10000000 AND a.id <> b.id
), reached AS (
    FROM links
    UNION
    SELECT reached.id, links.other FROM reached JOIN links ON reached.other = links.id
)
SELECT pu_location_id, do_location_id, arg_min(pickup, id) AS first_pickup, arg_min(dropoff, id) AS first_dropoff,
       max(pickup) AS last_pickup, count(*) AS records, sum(n)::BIGINT AS row_count
FROM records JOIN (SELECT id, min(other) AS head FROM reached GROUP BY id) USING (id)
GROUP BY pu_location_id, do_location_id, head
