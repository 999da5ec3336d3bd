"""Reference SQL for the news search jobs (keyword 'that', 100000 buckets)."""

_DOCS = """WITH docs AS (SELECT DISTINCT article_id, title, body FROM articles),
toks AS (
  SELECT article_id, title,
         string_split(lower(regexp_replace(body, '[^A-Za-z0-9_]', ' ', 'g')), ' ') AS tokens
  FROM docs),
terms AS (SELECT article_id, title, unnest(tokens) AS term FROM toks),
n AS (SELECT count(*) AS n_docs FROM docs)"""

TOKENIZE_SQL = _DOCS + "\nSELECT article_id, tokens FROM toks"

TERM_FREQUENCY_SQL = _DOCS + """
SELECT article_id, term, count(*) AS tf FROM terms WHERE term <> '' GROUP BY article_id, term"""

_IDF = _DOCS + """,
tf AS (SELECT article_id, term, count(*) AS tf FROM terms WHERE term <> '' GROUP BY article_id, term),
idf AS (
  SELECT term, count(*) AS df,
         CASE WHEN count(*) >= 2 THEN ln((any_value(n_docs) + 1.0) / (count(*) + 1.0)) ELSE 0.0 END AS idf
  FROM tf CROSS JOIN n GROUP BY term)"""

INVERSE_DOC_FREQUENCY_SQL = _IDF + "\nSELECT term, df, idf FROM idf"

TFIDF_SQL = _IDF + "\nSELECT article_id, term, tf * idf AS weight FROM tf JOIN idf USING (term)"


def _keyword(match: str) -> str:
    return _DOCS + f""",
kw AS (
  SELECT t.article_id, t.title, count(x.term) AS tf
  FROM toks t LEFT JOIN (SELECT article_id, term FROM terms WHERE {match}) x USING (article_id)
  GROUP BY t.article_id, t.title),
stat AS (SELECT count(*) AS n, count(*) FILTER (WHERE tf > 0) AS df FROM kw),
scored AS (
  SELECT article_id, title,
         tf * CASE WHEN df >= 2 THEN ln((n + 1.0) / (df + 1.0)) ELSE 0.0 END AS score
  FROM kw CROSS JOIN stat)"""


ATTACH_TITLES_SQL = _keyword("term = 'that'") + "\nSELECT article_id, title, score FROM scored"

NEWS_KEYWORD_SEARCH_SQL = _keyword("term = 'that'") + """
SELECT article_id, title, score,
       row_number() OVER (ORDER BY score DESC, title DESC NULLS LAST, article_id) = 1 AS best
FROM scored WHERE score > 0"""

HASHED_KEYWORD_SEARCH_SQL = _keyword(
    "term <> '' AND ('0x' || substr(md5(term), 1, 8))::BIGINT % 100000 = "
    "('0x' || substr(md5('that'), 1, 8))::BIGINT % 100000") + """
SELECT article_id, title, score FROM scored WHERE score > 0"""

KEYWORD_SEARCH_BATCH_SQL = _DOCS + """,
words(keyword) AS (VALUES ('that'), ('energy'), ('listrik'), ('harga')),
kw AS (
  SELECT w.keyword, t.article_id, t.title,
         (SELECT count(*) FROM unnest(t.tokens) u(term) WHERE u.term = w.keyword) AS tf
  FROM toks t CROSS JOIN words w),
stat AS (SELECT keyword, count(*) AS n, count(*) FILTER (WHERE tf > 0) AS df FROM kw GROUP BY keyword),
scored AS (
  SELECT keyword, article_id, title,
         tf * CASE WHEN df >= 2 THEN ln((n + 1.0) / (df + 1.0)) ELSE 0.0 END AS score
  FROM kw JOIN stat USING (keyword))
SELECT keyword, article_id, title, score,
       row_number() OVER (PARTITION BY keyword ORDER BY score DESC, title DESC NULLS LAST, article_id) = 1 AS best
FROM scored WHERE score > 0"""

ARTICLE_KEYWORDS_SQL = _IDF + """
SELECT article_id, CAST(position AS INTEGER) AS position, term, weight FROM (
  SELECT article_id, term, tf * idf AS weight, row_number() OVER (PARTITION BY article_id ORDER BY tf * idf DESC, term) AS position
  FROM tf JOIN idf USING (term) WHERE tf * idf > 0)
WHERE position <= 10"""

PHRASE_SEARCH_SQL = _DOCS + """,
words AS (SELECT article_id, title, list_filter(tokens, lambda t: t <> '') AS w FROM toks),
hits AS (
  SELECT article_id, title, len(list_filter(range(1, len(w)), lambda i: w[i] = 'of' AND w[i + 1] = 'the')) AS occurrences FROM words),
stat AS (SELECT count(*) AS n, count(*) FILTER (occurrences > 0) AS df FROM hits)
SELECT article_id, title, occurrences, occurrences * CASE WHEN df >= 2 THEN ln((n + 1.0) / (df + 1.0)) ELSE 0.0 END AS score
FROM hits CROSS JOIN stat WHERE occurrences > 0"""

RELATED_ARTICLES_SQL = _IDF + """,
w AS (SELECT article_id, term, tf * idf AS weight FROM tf JOIN idf USING (term) WHERE tf * idf > 0),
norm AS (SELECT article_id, sqrt(sum(weight * weight)) AS norm FROM w GROUP BY article_id),
pairs AS (
  SELECT a.article_id, b.article_id AS related_id, sum(a.weight * b.weight) AS product
  FROM w a JOIN w b USING (term) WHERE a.article_id <> b.article_id GROUP BY ALL),
ranked AS (
  SELECT p.article_id, related_id, product / (x.norm * y.norm) AS similarity,
         row_number() OVER (PARTITION BY p.article_id ORDER BY round(product / (x.norm * y.norm), 9) DESC, related_id) AS position
  FROM pairs p JOIN norm x ON x.article_id = p.article_id JOIN norm y ON y.article_id = related_id)
SELECT r.article_id, CAST(position AS INTEGER) AS position, related_id, d.title AS related_title, similarity
FROM ranked r JOIN docs d ON d.article_id = related_id WHERE position <= 5"""

TRENDING_WORDS_SQL = """WITH docs AS (
  SELECT DISTINCT article_id, body, CAST(date_trunc('month', published_at AT TIME ZONE 'UTC') AS DATE) AS month
  FROM articles WHERE published_at IS NOT NULL),
used AS (
  SELECT month, unnest(list_distinct(string_split(lower(regexp_replace(body, '[^A-Za-z0-9_]', ' ', 'g')), ' '))) AS term FROM docs),
months AS (SELECT month, count(*) AS na FROM docs GROUP BY month),
sizes AS (SELECT m.month, m.na, sum(e.na) AS nb FROM months m JOIN months e ON e.month < m.month GROUP BY ALL),
counts AS (SELECT month, term, count(*) AS a FROM used WHERE term <> '' GROUP BY ALL),
both_counts AS (
  SELECT c.month, c.term, c.a, coalesce(sum(e.a), 0) AS b
  FROM counts c LEFT JOIN counts e ON e.term = c.term AND e.month < c.month GROUP BY ALL),
cells AS (
  SELECT month, term, a, unnest([a, na - a, b, nb - b]) AS o,
         unnest([na * (a + b), na * (na + nb - a - b), nb * (a + b), nb * (na + nb - a - b)]) / (na + nb) AS e
  FROM both_counts JOIN sizes USING (month) WHERE a * nb > b * na),
scored AS (SELECT month, term, a, 2 * sum(CASE WHEN o > 0 THEN o * ln(o / e) ELSE 0 END) AS score FROM cells GROUP BY ALL)
SELECT month, CAST(position AS INTEGER) AS position, term, a AS n_articles, score FROM (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY round(score, 9) DESC, term) AS position FROM scored)
WHERE position <= 10"""

NEWS_ALERTS_SQL = _DOCS + """,
searches(search, words) AS (VALUES ('energy', ['energy']), ('electricity', ['electricity']), ('listrik', ['listrik']),
                                   ('harga naik', ['harga', 'naik']), ('banjir', ['banjir']))
SELECT DISTINCT search, article_id, title, published_at
FROM toks JOIN searches ON list_has_all(tokens, words) JOIN (SELECT article_id, published_at FROM articles) USING (article_id)"""
