SELECT route_id, margin_pct, count(*) AS delivery_count,
    avg((100 * (epoch_us(arrived_at) - epoch_us(departed_at))
        <= (100 + margin_pct) * (epoch_us(promised_at) - epoch_us(departed_at)))::INT) AS kept_share
FROM deliveries, unnest([0, 10, 25, 50, 100]) AS margins(margin_pct)
WHERE arrived_at > departed_at AND promised_at > departed_at
GROUP BY route_id, margin_pct
