-- uses: instance_readings
SELECT instance_name, count(DISTINCT server_name) AS n_servers, count(*) AS n_readings, avg(sql_cpu) AS mean_cpu,
       list_sort(list(sql_cpu))[(count(*) * 50 + 99) // 100] AS p50,
       list_sort(list(sql_cpu))[(count(*) * 95 + 99) // 100] AS p95,
       list_sort(list(sql_cpu))[(count(*) * 99 + 99) // 100] AS p99
FROM instance_readings GROUP BY instance_name
