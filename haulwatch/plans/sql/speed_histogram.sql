SELECT ['0-60%', '60-80%', '80-100%', '100-115%', '115%+ BREACH'][
        5 - len([edge FOR edge IN [60, 80, 100, 115] IF speed_pct_of_max < edge])
    ] AS speed_bucket,
    count(*) AS window_count, count(*) FILTER (speed_pct_of_max IS NULL) AS unknown_count
FROM {{last_hour}}
GROUP BY speed_bucket
