-- Complete lines inside the first 65,536 bytes of each .jsonl file.
SELECT line_id, file_name, byte_offset, line FROM review_jsonl
WHERE suffix(file_name, '.jsonl') AND byte_offset + octet_length(encode(line)) + 1 <= 65536
