-- Objects with two or more distinct writes.
SELECT object_key, count(*) AS writes, count(DISTINCT body) AS distinct_bodies,
       make_timestamp(epoch_us(min(written_at))) AS first_written,
       make_timestamp(epoch_us(max(written_at))) AS last_written
FROM (SELECT DISTINCT object_key, body, written_at FROM landing_writes)
GROUP BY object_key HAVING count(*) >= 2
