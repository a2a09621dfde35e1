SELECT 'raw_data/to_processed/playlist_data_' || strftime(fetched_at, '%Y-%m-%d_%H-%M-%S') || '_' || playlist_id
        || '.json' AS file_path,
    total, next_page, len(items)::INT AS item_count,
    coalesce(array_to_string([item.track.id FOR item IN items IF item.track.id IS NOT NULL], ','), '') AS song_ids
FROM playlist_snapshots
WHERE items IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY fetched_at DESC) = 1
