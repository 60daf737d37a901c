SELECT event_id, event_time, src_path FROM landing_files
WHERE event_type = 'created' AND NOT is_directory AND suffix(src_path, '.csv')
  AND regexp_full_match(src_path, '\./[^/]+')
