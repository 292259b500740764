WITH hours AS (
    SELECT area, date_trunc('hour', order_date) AS hour, count(*) AS deliveries,
           median((epoch_us(exec_date) - epoch_us(delivery_date)) / 6e7) AS median_delay
    FROM pd_orders JOIN pd_locations USING (location_id)
    WHERE area IS NOT NULL AND exec_date IS NOT NULL AND delivery_date IS NOT NULL
    GROUP BY ALL
), usual AS (
    SELECT area, dayofweek(hour) AS d, hour(hour) AS h, median(median_delay) AS usual_delay FROM hours GROUP BY ALL
), compared AS (
    SELECT hours.*, usual_delay, d, h
    FROM hours JOIN usual ON hours.area = usual.area AND dayofweek(hours.hour) = d AND hour(hours.hour) = h
), spread AS (
    SELECT area, d, h, median(abs(median_delay - usual_delay)) AS spread FROM compared GROUP BY ALL
)
SELECT area, hour, deliveries, median_delay, usual_delay
FROM compared JOIN spread USING (area, d, h)
WHERE median_delay > usual_delay + 4 * spread
