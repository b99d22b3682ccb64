SELECT kafka_partition, 'gap' AS finding,
    lag(kafka_offset) OVER (PARTITION BY kafka_partition ORDER BY kafka_offset) + 1 AS first_offset,
    kafka_offset - 1 AS last_offset, last_offset - first_offset + 1 AS message_count
FROM raw_telemetry
QUALIFY message_count > 0
UNION ALL
SELECT kafka_partition, 'repeat', kafka_offset, kafka_offset, count(*) - 1
FROM raw_telemetry
GROUP BY kafka_partition, kafka_offset
HAVING count(*) > 1
