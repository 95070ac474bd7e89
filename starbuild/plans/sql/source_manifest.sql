-- Every staged file with its listed size.
SELECT file_name, size_bytes FROM feed_files
