SELECT path, octet_length(content) AS n_bytes, sha256(content) AS sha256,
    NOT contains(path, '/') AND ends_with(path, '.pdf') AS in_default_scan,
    count(*) OVER (PARTITION BY content) AS n_copies,
    min(path) OVER (PARTITION BY content) AS first_path
FROM invoice_files
WHERE octet_length(content) > 0 AND ends_with(lower(path), '.pdf')
    AND NOT contains('/' || path, '/_') AND NOT contains('/' || path, '/.')
