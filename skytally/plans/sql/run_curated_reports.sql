SELECT 'route_avg_base_fare' AS report, count(*) AS row_count, coalesce(fsum(avg_base_fare), 0) AS control_total
FROM {{route_avg_base_fare}}
UNION ALL
SELECT 'route_duration_stats', count(*), coalesce(fsum(avg_travel_duration), 0)
FROM {{route_duration_stats}}
UNION ALL
SELECT 'offer_fare_difference', count(*), coalesce(fsum(abs(fare_difference)), 0)
FROM {{offer_fare_difference}}
UNION ALL
SELECT 'route_daily_cumulative_income', count(*), coalesce(fsum(cum_total_fare), 0)
FROM {{route_daily_cumulative_income}}
UNION ALL
SELECT 'airport_non_stop_ranking', count(*), coalesce(fsum(airport_rank), 0)
FROM {{airport_non_stop_ranking}}
UNION ALL
SELECT 'offer_route_distance_range', count(*), coalesce(fsum(max_travel_distance), 0)
FROM {{offer_route_distance_range}}
UNION ALL
SELECT 'monthly_route_max_fare_ranking', count(*), coalesce(fsum(max_total_fare), 0)
FROM {{monthly_route_max_fare_ranking}}
UNION ALL
SELECT 'offer_running_airport_income', count(*), coalesce(fsum(cumulative_income), 0)
FROM {{offer_running_airport_income}}
UNION ALL
SELECT 'airport_monthly_cumulative_income', count(*), coalesce(fsum(cumulative_income), 0)
FROM {{airport_monthly_cumulative_income}}
UNION ALL
SELECT 'offer_airport_mean_fare_rank', count(*), coalesce(fsum(airport_rank), 0)
FROM {{offer_airport_mean_fare_rank}}
