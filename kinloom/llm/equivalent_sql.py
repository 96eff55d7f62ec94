"""DuckDB reference queries that reproduce the corpus reports by brute-force comparison of every window."""

REPEATED_PASSAGES = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT row, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs
), windows AS (
    SELECT row, place, string_agg(word, ' ') OVER ahead AS passage FROM words
    WINDOW ahead AS (PARTITION BY row ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
    QUALIFY count(*) OVER ahead = 35
), repeats AS (
    SELECT row, place FROM windows QUALIFY count(*) OVER (PARTITION BY passage) > 1
), kept AS (
    SELECT row, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM words ANTI JOIN (SELECT row, unnest(range(place, place + 35)) AS place FROM repeats) USING (row, place)
    GROUP BY row
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (row)
"""

BENCHMARK_OVERLAP = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row, is_item, doc_id, item_id::VARCHAR AS item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT false AS is_item, doc_id, text FROM documents
        UNION ALL BY NAME SELECT true AS is_item, item_id, text FROM benchmark
    )
), ahead AS (
    SELECT row, is_item, item_id, place, width,
        list(word) OVER (PARTITION BY row ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM (
        SELECT row, is_item, item_id, least(len(words), 10) AS width, unnest(words) AS word,
            generate_subscripts(words, 1) AS place
        FROM texts
    )
), windows AS (
    SELECT item_id, width, array_to_string(words, ' ') AS passage FROM ahead WHERE is_item AND len(words) = width
), probes AS (
    SELECT row, place, array_to_string(words[1:widths.width], ' ') AS passage
    FROM ahead JOIN (SELECT DISTINCT width FROM windows) AS widths ON len(words) >= widths.width WHERE NOT is_item
), hits AS (
    SELECT row, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (SELECT row, item_id, unnest(range(place, place + width)) AS place FROM probes JOIN windows USING (passage))
    GROUP BY row
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, hits.row IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits ON texts.row = hits.row WHERE NOT is_item
"""
