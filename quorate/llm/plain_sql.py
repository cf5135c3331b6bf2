"""Unoptimized DuckDB reference implementations of the corpus queries that can be expressed in plain SQL."""

_FOLDED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

BENCHMARK_OVERLAP = rf"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
        regexp_extract_all({_FOLDED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item_id, regexp_extract_all({_FOLDED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM benchmark
), windows AS (
    SELECT item_id, least(len(words), 10) AS n,
        unnest([array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]) AS passage
    FROM items WHERE len(words) > 0
), words AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM texts
), passages AS (
    SELECT row_no, i, string_agg(word, ' ') OVER (
        PARTITION BY row_no, n ORDER BY i ROWS BETWEEN CURRENT ROW AND n - 1 FOLLOWING
    ) AS passage
    FROM words, (SELECT DISTINCT n FROM windows)
), hits AS (
    SELECT row_no, item_id, unnest(range(i, i + n)) AS i FROM passages JOIN windows USING (passage)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT i) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(i) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (row_no)
GROUP BY row_no, doc_id
"""

# Connected components: given nodes (row_no, id) and symmetric links (a, b), get each node's degree and min reachable id.
_GROUPS = """
reached AS (
    SELECT row_no, id FROM nodes
    UNION
    SELECT b, id FROM reached JOIN links ON a = row_no
), groups AS (
    SELECT row_no, min(id) AS component_id, (SELECT count(*) FROM links WHERE a = row_no) AS n_links
    FROM reached GROUP BY row_no
)"""

NEAR_DUPLICATE_TEXTS = rf"""
WITH RECURSIVE nodes AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id AS id, regexp_extract_all({_FOLDED}, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT row_no,
        string_agg(word, ' ') OVER (PARTITION BY row_no ORDER BY i ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM (SELECT row_no, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM nodes)
    QUALIFY i <= greatest(n - 4, 1)
), sizes AS (
    SELECT row_no, count(*) AS n_shingles FROM shingles GROUP BY row_no
), links AS MATERIALIZED (
    SELECT a, b
    FROM (
        SELECT x.row_no AS a, y.row_no AS b, count(*) AS common
        FROM shingles x JOIN shingles y ON x.shingle = y.shingle AND x.row_no <> y.row_no GROUP BY ALL
    ) JOIN sizes x ON x.row_no = a JOIN sizes y ON y.row_no = b
    WHERE 100 * common >= 75 * (x.n_shingles + y.n_shingles - common)
), {_GROUPS}
SELECT id AS doc_id, coalesce(n_shingles, 0) AS n_shingles, component_id, n_links
FROM nodes JOIN groups USING (row_no) LEFT JOIN sizes USING (row_no)
"""

NEAR_DUPLICATE_VECTORS = f"""
WITH RECURSIVE nodes AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, vec_id AS id, embedding::DOUBLE[] AS vector FROM embeddings
), directed AS MATERIALIZED (
    SELECT * FROM nodes
    WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector) AND len([x FOR x IN vector IF x <> 0]) > 0
), links AS MATERIALIZED (
    SELECT x.row_no AS a, y.row_no AS b
    FROM directed x JOIN directed y ON x.row_no <> y.row_no
    WHERE CASE WHEN len(x.vector) = len(y.vector) THEN list_cosine_similarity(x.vector, y.vector) >= 0.9 END
), {_GROUPS}
SELECT id AS vec_id, n_links, component_id, id = component_id AS kept FROM nodes JOIN groups USING (row_no)
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY html) AS last_id FROM pages
), references_made AS (
    SELECT *, CASE WHEN strlen(payload) >= 1000 AND page_id IS DISTINCT FROM last_id THEN last_id END AS refers_to
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM references_made
"""

PHRASE_COLLOCATIONS = r"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (SELECT coalesce(lang, 'und') AS lang,
                 unnest(regexp_split_to_array(
                     translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
                 )) AS piece
          FROM documents)
), totals AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang
), frequent AS MATERIALIZED (
    SELECT lang, phrase, string_split(phrase, ' ') AS words, count(*) AS f
    FROM (SELECT lang, unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)])
                       AS phrase
          FROM pieces, range(1, 6) sizes (size))
    GROUP BY lang, phrase HAVING f >= 100
), cuts AS (
    SELECT *, unnest(range(1, len(words))) AS k FROM frequent candidate
    WHERE NOT EXISTS (
        FROM frequent longer
        WHERE longer.lang = candidate.lang AND longer.f = candidate.f AND longer.phrase <> candidate.phrase
          AND contains(' ' || longer.phrase || ' ', ' ' || candidate.phrase || ' ')
    )
), scored AS (
    SELECT cuts.lang, cuts.phrase, cuts.f AS a, head.f AS l, tail.f AS r, n,
           (1000::HUGEINT * a * n // (l::HUGEINT * r))::BIGINT AS score
    FROM cuts
    JOIN totals USING (lang)
    JOIN frequent head ON head.lang = cuts.lang AND head.words = cuts.words[:k]
    JOIN frequent tail ON tail.lang = cuts.lang AND tail.words = cuts.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, * EXCLUDE (lang)
FROM scored QUALIFY rank <= 2000
"""

# Covers only the columns derived from the three base phrases.
LICENSE_PHRASES = r"""
WITH texts AS MATERIALIZED (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
), places AS (
    SELECT doc_id, label, unnest([i FOR i IN range(len(words)) IF words[i + 1:i + len(phrase)] = phrase]) AS start
    FROM texts, (VALUES ('mit', ['under', 'the', 'mit', 'license']), ('cc-by-nc', ['cc', 'by', 'nc']),
                        ('apache-2', ['apache', 'license', 'version', '2'])) phrases (label, phrase)
    WHERE list_has_all(words, phrase)
)
SELECT doc_id, len(words) AS n_words, count(start) AS n_base, min(start) AS first_word, max(start) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (doc_id)
GROUP BY ALL
"""
