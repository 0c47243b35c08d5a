WITH tokenized AS (
    SELECT row_number() OVER () AS row_no, doc_id,
        -- CRC-32 of the id as text, one bit at a time.
        xor(4294967295, list_reduce(
            flatten([[ascii(digit)::BIGINT, 0, 0, 0, 0, 0, 0, 0]
                FOR digit IN regexp_extract_all(coalesce(doc_id::VARCHAR, ''), '.')]),
            lambda crc, byte: xor(xor(crc, byte) >> 1, (xor(crc, byte) & 1) * 3988292384),
            4294967295
        )) % 7 = 2 AS held_out,
        list_append(regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ), '') AS words
    FROM documents
),
tokens AS MATERIALIZED (SELECT row_no, doc_id, held_out, unnest(words) AS word FROM tokenized),
counts AS (SELECT word, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY word)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known,
    (SELECT coalesce(sum(n), 0) FROM counts)::BIGINT AS train_tokens,
    sum(log10(coalesce(n, 0) + 1))
        - count(*) * (SELECT log10(coalesce(sum(n + 1), 0) + 1) FROM counts) AS base_score
FROM tokens LEFT JOIN counts USING (word)
GROUP BY row_no, doc_id, held_out
