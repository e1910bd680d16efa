-- The landed files that bronze lacks, and whether a later one has been loaded.
SELECT landed.*,
       EXISTS (FROM bronze_lineage WHERE source_name = landed.source_name AND _source_file > file_path) AS late
FROM (
    SELECT split_part(file_path, '/', 1) AS source_name, file_path, max(file_modified_at) AS file_modified_at,
           count(*) FILTER (regexp_matches(line_text, '[^\s\pZ\x0b\x85]')) AS records
    FROM landing_lines
    GROUP BY ALL
) AS landed
WHERE source_name IN ('markets', 'news', 'posts')
  AND NOT EXISTS (FROM bronze_lineage WHERE source_name = landed.source_name AND _source_file = file_path)
