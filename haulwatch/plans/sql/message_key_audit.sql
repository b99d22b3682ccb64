SELECT vehicle_id, count(*) AS message_count, count(*) - count(msg_key) AS unkeyed_count,
    count(*) FILTER (msg_key != encode(vehicle_id)) AS miskeyed_count,
    count(DISTINCT kafka_partition) AS partition_count
FROM (SELECT *, payload ->> 'vehicle_id' AS vehicle_id FROM {{parsed_messages}})
WHERE vehicle_id IS NOT NULL
GROUP BY vehicle_id
HAVING unkeyed_count > 0 OR miskeyed_count > 0 OR partition_count > 1
