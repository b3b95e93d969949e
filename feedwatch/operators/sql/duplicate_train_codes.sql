-- duplicate_train_codes: reference SQL (DuckDB) over the stored tables.
SELECT batch_id, train_code, count(*)::BIGINT AS duplicate_count
FROM trains WHERE train_code IS NOT NULL
GROUP BY batch_id, train_code HAVING count(*) > 1
