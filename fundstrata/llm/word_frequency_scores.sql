-- The word-frequency baseline of lm_scores. A single space stands for the end token, since no word can equal it.
WITH RECURSIVE digits AS (
    SELECT doc_id, doc_id::VARCHAR AS id_text FROM documents
), checksum AS (
    -- CRC-32 of the id's text, one bit per step.
    SELECT doc_id, id_text, 0 AS step, 4294967295::BIGINT AS state FROM digits
    UNION ALL
    SELECT doc_id, id_text, step + 1,
           xor(state >> 1, 3988292384 * (xor(state, ascii(id_text[step // 8 + 1]) >> (step % 8)) & 1))
    FROM checksum WHERE step < 8 * length(id_text)
), folds AS (
    SELECT doc_id, xor(state, 4294967295) % 10 = 0 AS held_out FROM checksum WHERE step = 8 * length(id_text)
), lowered AS (
    SELECT doc_id, held_out,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents JOIN folds USING (doc_id)
), tokens AS (
    SELECT doc_id, held_out, unnest(regexp_extract_all(text, '[^\x20\x09-\x0D]+') || [' ']) AS token FROM lowered
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known,
       (SELECT coalesce(sum(c), 0) FROM counts)::BIGINT AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.1) / (SELECT coalesce(sum(c), 0) + 0.1 * (count(*) + 1) FROM counts)))
           AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
