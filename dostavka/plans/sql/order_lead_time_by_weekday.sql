WITH timed AS (
    SELECT CAST(isodow(order_date) AS INTEGER) AS weekday,
           CAST(hour(order_date) AS INTEGER) AS hour_of_day,
           exec_date IS NOT NULL AS delivered,
           exec_date > delivery_date AS late,
           date_diff('microsecond', order_date, delivery_date) AS promised,
           date_diff('microsecond', order_date, exec_date) AS actual
    FROM pd_orders
)
SELECT weekday, hour_of_day,
       count(*) AS orders,
       count(*) FILTER (WHERE delivered) AS delivered,
       count(*) FILTER (WHERE late) AS late,
       CASE WHEN count(promised) > 0
            THEN CAST(sum(promised) AS DOUBLE) / (count(promised) * 60000000.0) END
           AS mean_promised_minutes,
       CASE WHEN count(actual) > 0
            THEN CAST(sum(actual) AS DOUBLE) / (count(actual) * 60000000.0) END
           AS mean_actual_minutes
FROM timed
GROUP BY weekday, hour_of_day
