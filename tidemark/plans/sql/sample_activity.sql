-- Rows whose id's MD5 prefix (8 hex digits) is divisible by 100.
SELECT * FROM activity_log WHERE CAST(('0x' || substr(md5(CAST(id AS VARCHAR)), 1, 8)) AS BIGINT) % 100 = 0
