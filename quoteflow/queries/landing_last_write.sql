-- Each object's latest write (ties broken by the greater body).
SELECT object_key, body, make_timestamp(epoch_us(written_at)) AS written_at
FROM (SELECT *, row_number() OVER (PARTITION BY object_key ORDER BY written_at DESC, body DESC) AS rn
      FROM landing_writes)
WHERE rn = 1
