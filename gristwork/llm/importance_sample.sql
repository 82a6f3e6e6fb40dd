WITH RECURSIVE words AS (
    SELECT doc_id, is_target, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    )) AS word
    FROM (SELECT doc_id, false AS is_target, text FROM documents UNION ALL SELECT NULL, true, text FROM benchmark)
),
-- CRC-32, one bit at a time. 3988292384 is its reversed polynomial, and each byte gives its lowest bit first.
checksums AS (
    SELECT word, encode(word)::BIT AS bits, 0 AS done, 4294967295 AS state FROM (SELECT DISTINCT word FROM words)
    UNION ALL
    SELECT word, bits, done + 1, xor(state >> 1, xor(state & 1, get_bit(bits, xor(done, 7))) * 3988292384)
    FROM checksums
    WHERE done < bit_length(bits)
),
features AS (
    SELECT doc_id, is_target, xor(state, 4294967295) % 10000 AS bucket
    FROM words JOIN checksums USING (word)
    WHERE done = bit_length(bits)
),
counts AS (
    SELECT bucket, count_if(is_target)::DOUBLE AS wanted, count_if(NOT is_target)::DOUBLE AS found
    FROM features
    GROUP BY ALL
),
gains AS (
    SELECT bucket, floor(1000 * ln(
        (wanted + 1) * (sum(found) OVER () + 10000) / ((found + 1) * (sum(wanted) OVER () + 10000))
    ))::BIGINT AS gain
    FROM counts
),
scores AS (
    SELECT doc_id, count(gain) AS n_features, coalesce(sum(gain), 0)::BIGINT AS weight,
        weight + floor(-1000 * ln(-ln(
            (('0x' || left(sha256('2024:' || doc_id), 8))::BIGINT + 0.5::DOUBLE) / 4294967296
        )))::BIGINT AS score
    FROM documents LEFT JOIN features USING (doc_id) LEFT JOIN gains USING (bucket)
    GROUP BY doc_id
),
drawn AS (
    SELECT doc_id, row_number() OVER (ORDER BY score DESC, doc_id) AS rank
    FROM scores
    WHERE n_features >= 20
    QUALIFY rank <= count(*) OVER () // 10
)
SELECT doc_id, n_features, weight, score, rank FROM scores LEFT JOIN drawn USING (doc_id)
