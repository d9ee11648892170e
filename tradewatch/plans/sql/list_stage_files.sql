SELECT file_path, octet_length(file_bytes) AS size_bytes, modified_at FROM stage_files
