SELECT origin, file_id, -1::BIGINT AS pos, file_name,
       CASE WHEN kind IS NULL THEN 'bad_name'
            WHEN regexp_full_match(coalesce(body, ''), '\s*') THEN 'no_body'
            WHEN NOT json_valid(body) THEN 'bad_json'
            ELSE 'no_envelope' END AS reason
FROM data_files JOIN downloads USING (origin, file_id, file_name, readable)
WHERE kind IS NULL OR NOT readable
UNION ALL
SELECT origin, file_id, pos, file_name, reason
FROM data_rows JOIN data_files USING (origin, file_id)
WHERE reason IS NOT NULL
