"""DuckDB equivalents of the predefined queries that can be expressed in SQL."""

_TERMS_SQL = r"""unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'))"""

BEST_MATCHING_DOCUMENTS = f"""
WITH words AS (SELECT doc_id, {_TERMS_SQL} AS term FROM documents),
occurrences AS (SELECT doc_id, term, count(*) AS tf FROM words GROUP BY ALL),
lengths AS (SELECT doc_id, sum(tf)::BIGINT AS n FROM occurrences GROUP BY ALL),
corpus AS (SELECT count(*) AS documents, sum(n)::BIGINT AS terms FROM lengths),
norms AS (SELECT doc_id, 50 + (50 * n * documents) // terms AS m FROM lengths, corpus),
weights AS (
    SELECT term, floor(1000 * ln((2 * any_value(documents) + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS w
    FROM occurrences, corpus GROUP BY term
),
asked AS (SELECT DISTINCT * FROM (SELECT item_id, {_TERMS_SQL} AS term FROM benchmark)),
scores AS (
    SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 20 * m)))::BIGINT AS score
    FROM asked JOIN weights USING (term) JOIN occurrences USING (term) JOIN norms USING (doc_id) GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 50"""
