"""DuckDB SQL equivalents of selected plans, run against the same input tables."""

EXACT_COPY_GROUPS = """
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

ARCHIVED_PAGES = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
holders AS (
    SELECT *, CASE WHEN strlen(payload) >= 1000
                   THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
    FROM payloads)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM holders
"""

TEXTS_WITHOUT_BOILERPLATE = r"""
WITH split AS (
    SELECT doc_id, source, string_split(coalesce(text, ''), chr(10)) AS own FROM documents),
numbered AS (
    SELECT doc_id, source, unnest(own) AS line, generate_subscripts(own, 1)::INT - 1 AS number
    FROM split),
lines AS (
    SELECT *, regexp_replace(line, '^[ \t\v\f\r]+|[ \t\v\f\r]+$', '', 'g') AS bare FROM numbered),
judged AS (
    SELECT *, bare <> '' AND count(DISTINCT source) OVER (PARTITION BY bare) >= 5 AS goes
    FROM lines)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_removed,
       coalesce(list(number ORDER BY number) FILTER (goes), []) AS removed_lines,
       coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT goes), '') AS text
FROM judged
GROUP BY doc_id
"""

NEAR_COPY_GROUPS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS own
    FROM documents),
words AS (
    SELECT doc_id, unnest(own) AS word, generate_subscripts(own, 1) AS place, len(own) AS n
    FROM worded),
shingles AS (
    SELECT DISTINCT doc_id, shingle FROM (
        SELECT *, string_agg(word, ' ') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
        FROM words)
    WHERE place <= greatest(n - 4, 1)),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 80 * (a.n_shingles + b.n_shingles - n)),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reach JOIN links ON one = reached),
partners AS (
    SELECT doc_id, count(other) AS n_links
    FROM documents LEFT JOIN links ON one = doc_id AND other != doc_id GROUP BY doc_id)
SELECT doc_id, n_shingles, min(reached) AS component_id, n_links
FROM sizes JOIN reach USING (doc_id) JOIN partners USING (doc_id) GROUP BY ALL
"""

COLLOCATIONS = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(piece, '[^\x20\x09]+') AS w
    FROM documents, unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]')) AS own(piece)),
totals AS (SELECT lang, sum(len(w))::BIGINT AS n FROM pieces GROUP BY lang),
counts AS MATERIALIZED (
    SELECT lang, phrase, string_split(phrase, ' ') AS w, count(*) AS f FROM (
        SELECT lang, unnest([array_to_string(w[i : i + k - 1], ' ')
                             FOR i IN range(1, len(w) - k + 2)]) AS phrase
        FROM pieces, range(1, 4) AS lengths(k))
    GROUP BY lang, phrase HAVING f >= 10),
absorbed AS (
    SELECT short.lang, short.phrase
    FROM (SELECT lang, f, unnest([w[1:2], w[2:3]]) AS w FROM counts WHERE len(w) = 3) AS longer
    JOIN counts AS short USING (lang, w) WHERE 100 * longer.f >= 50 * short.f),
scored AS (
    SELECT whole.lang, whole.phrase, whole.f AS a, head.f AS l, rest.f AS r,
           (1000000::HUGEINT * a * a // (l::HUGEINT * r))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(w))) AS k
          FROM counts ANTI JOIN absorbed USING (lang, phrase)) AS whole
    JOIN counts AS head ON head.lang = whole.lang AND head.w = whole.w[:k]
    JOIN counts AS rest ON rest.lang = whole.lang AND rest.w = whole.w[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY whole.lang, whole.phrase ORDER BY score, k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored JOIN totals USING (lang)
QUALIFY rank <= 2000
"""
