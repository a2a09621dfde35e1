WITH placed AS (
    SELECT if(starts_with(file_path, 'raw_data/to_processed/'), file_path, NULL) AS moved_from,
        regexp_replace(file_path, '^raw_data/to_processed/', 'raw_data/processed/') AS new_path, content
    FROM raw_files
)
SELECT new_path AS file_path, moved_from, strlen(content) AS size_bytes, sha256(content) AS sha256
FROM placed
QUALIFY row_number() OVER (PARTITION BY new_path ORDER BY moved_from NULLS LAST) = 1
