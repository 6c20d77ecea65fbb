-- Each metering row's credits divided among the queries running in it, by their time inside.
WITH m AS (SELECT row_number() OVER () AS id, * FROM warehouse_metering),
q AS (SELECT warehouse_name, user_name, epoch_us(start_time) AS s, epoch_us(start_time) + execution_time * 1000 AS e
      FROM query_log WHERE warehouse_name IS NOT NULL AND execution_time > 0),
inside AS (
  SELECT m.id, q.user_name, least(q.e, epoch_us(m.end_time)) - greatest(q.s, epoch_us(m.start_time)) AS busy
  FROM m JOIN q ON q.warehouse_name = m.warehouse_name AND q.s < epoch_us(m.end_time) AND q.e > epoch_us(m.start_time)),
total AS (SELECT id, sum(busy) AS total FROM inside GROUP BY 1)
SELECT m.warehouse_name, m.start_time::DATE AS usage_date, i.user_name,
       sum(coalesce(m.credits_used, 0)::DOUBLE * coalesce(i.busy / t.total, 1)) AS credits,
       sum(coalesce(i.busy, 0)) / 1e6 AS busy_seconds
FROM m LEFT JOIN inside i USING (id) LEFT JOIN total t USING (id)
GROUP BY 1, 2, 3
