"""DuckDB reference queries for the jobs in :mod:`starcast.llm.jobs` that can be expressed in plain SQL."""

_WORD_LISTS_CTE = r"""
word_lists AS (
    SELECT row_number() OVER () AS doc, doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents)"""

BACKOFF_SCORES = f"""
WITH {_WORD_LISTS_CTE},
tokens AS (SELECT doc, unnest(words) AS w3, generate_subscripts(words, 1) AS place FROM word_lists),
grams AS (
    SELECT *, lag(w3, 2, '') OVER own AS w1, lag(w3, 1, '') OVER own AS w2
    FROM tokens WINDOW own AS (PARTITION BY doc ORDER BY place)),
elsewhere AS (
    SELECT doc, place,
           count(*) FILTER (place = 1) OVER () - 1 AS n_texts,
           count(*) OVER () - count(*) OVER (PARTITION BY doc) AS c0,
           count(*) OVER (PARTITION BY w3) - count(*) OVER (PARTITION BY doc, w3) AS c1,
           count(*) OVER (PARTITION BY w2, w3) - count(*) OVER (PARTITION BY doc, w2, w3) AS c2,
           count(*) OVER (PARTITION BY w1, w2, w3) - count(*) OVER (PARTITION BY doc, w1, w2, w3) AS c3
    FROM grams),
scores AS (
    SELECT doc, c1, c3,
           CASE WHEN c3 > 0 THEN c3 / coalesce(lag(c2) OVER own, n_texts)
                WHEN c2 > 0 THEN 0.4 * c2 / coalesce(lag(c1) OVER own, n_texts)
                WHEN c1 > 0 THEN 0.16 * c1 / c0
                ELSE 0.064 / (c0 + 1) END AS score
    FROM elsewhere WINDOW own AS (PARTITION BY doc ORDER BY place))
SELECT doc_id, count(score) AS n_words, count(*) FILTER (c3 > 0) AS n_matched,
       count(*) FILTER (c1 = 0) AS n_unknown, coalesce(sum(log10(score)), 0) AS log10_score,
       avg(log10(score)) AS log10_per_word
FROM word_lists LEFT JOIN scores USING (doc) GROUP BY doc, doc_id"""

DOCUMENT_GROUPS = f"""
WITH RECURSIVE {_WORD_LISTS_CTE},
sets AS (
    SELECT doc, doc_id,
           list_distinct([array_to_string(words[place:place + 4], ' ')
                          FOR place IN range(1, greatest(len(words) - 4, least(len(words), 1)) + 1)]) AS shingles
    FROM word_lists),
members AS (SELECT doc, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc, b.doc AS other FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc, b.doc, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
reached(doc, other_id) AS (
    SELECT doc, doc_id FROM sets
    UNION SELECT links.other, other_id FROM reached JOIN links USING (doc))
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM sets JOIN (SELECT doc, min(other_id) AS component_id FROM reached GROUP BY doc) USING (doc)"""
