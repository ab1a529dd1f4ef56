-- Sightings that landed more than an hour behind the latest earlier arrival.
SELECT seq, id, fetched_at, CAST(floor(lag_us / 1000000) AS BIGINT) AS lag_seconds
FROM (
  SELECT seq, id, fetched_at,
         epoch_us(max(fetched_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
           - epoch_us(fetched_at) AS lag_us
  FROM (SELECT DISTINCT ON (seq) seq, id, fetched_at FROM volumes)
)
WHERE lag_us > 3600000000
