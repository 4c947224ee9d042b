"""DuckDB queries for the corpus results that are expressible in SQL. They expect views named after the source tables."""


def _ascii_lower(expr: str) -> str:
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


WORD_LIKELIHOOD = rf"""
WITH tokens AS MATERIALIZED (
    SELECT doc_id, held_out,
           unnest(regexp_extract_all({_ascii_lower("coalesce(text, '')")}, '[^\x20\x09-\x0D]+') || ['']) AS token
    FROM (
        WITH RECURSIVE crc(doc_id, digits, step, value) AS (
            SELECT doc_id, doc_id::VARCHAR, 0, 4294967295 FROM documents
            UNION ALL
            SELECT doc_id, digits, step + 1,
                   xor(value >> 1, (xor(value, ascii(digits[step // 8 + 1]) >> (step % 8)) & 1) * 3988292384)
            FROM crc WHERE step < 8 * length(digits)
        )
        SELECT doc_id, xor(value, 4294967295) % 7 = 2 AS held_out FROM crc WHERE step = 8 * length(digits)
    ) JOIN documents USING (doc_id)
),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, (SELECT sum(seen) FROM counts) AS train_tokens,
       sum(log10((coalesce(seen, 0) + 1) / (SELECT sum(seen) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
"""

URL_RULES = f"""
WITH rules(domain, prefix) AS (
    VALUES ('com', '/'), ('example.com', '/en/'), ('www.example.com', '/en/'), ('net', '/es/'), ('net', '/fr/')
),
located AS (
    SELECT page_id, {_ascii_lower("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT *, (
    SELECT arg_max(domain || prefix, length(domain || prefix)) FROM rules
    WHERE ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
) AS rule
FROM located
"""
