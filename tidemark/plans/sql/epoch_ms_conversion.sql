-- Wire form of each row's timestamp and back.
SELECT id, epoch_ms("timestamp") AS ts_ms, make_timestamp(epoch_ms("timestamp") * 1000) AS back FROM activity_log
