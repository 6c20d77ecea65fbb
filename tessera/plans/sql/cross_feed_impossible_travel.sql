-- Card and partner transactions of one user within 24 hours that would need more than 900 km/h.
WITH pairs AS (
  SELECT c.arrival_seq AS card_arrival_seq, p.arrival_seq AS partner_arrival_seq, c.user_id,
         abs(epoch_us(c."timestamp") - epoch_us(p."timestamp")) / 3.6e9 AS hours,
         2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(p.latitude - c.latitude) / 2), 2)
           + cos(radians(c.latitude)) * cos(radians(p.latitude)) * pow(sin(radians(p.longitude - c.longitude) / 2), 2)))) AS distance_km
  FROM card_transactions c JOIN partner_transactions p ON c.user_id = p.user_id
    AND p."timestamp" BETWEEN c."timestamp" - INTERVAL 24 HOUR AND c."timestamp" + INTERVAL 24 HOUR
  WHERE isfinite(c.latitude) AND isfinite(c.longitude) AND isfinite(p.latitude) AND isfinite(p.longitude)),
speeds AS (
  SELECT *, CASE WHEN hours > 0 THEN distance_km / hours WHEN distance_km > 0 THEN 'inf'::DOUBLE ELSE 0 END AS speed_kmh FROM pairs)
SELECT * FROM speeds WHERE speed_kmh > 900
