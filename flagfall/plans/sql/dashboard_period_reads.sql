SELECT period, trip_day::TIMESTAMP AS trip_date, count(*) AS total_trips, avg(trip_distance) AS avg_trip_distance,
       sum(total_amount) AS total_revenue
FROM trips
JOIN (
    VALUES ('day', '2024-03-10', '2024-03-10'), ('week', '2024-12-30', '2025-01-05'),
           ('quarter', '2024-01-01', '2024-03-31'), ('until', '-infinity', '2023-10-31'),
           ('since', '2025-02-15', 'infinity')
) periods(period, first_day, last_day) ON trip_day BETWEEN first_day::DATE AND last_day::DATE
GROUP BY ALL
