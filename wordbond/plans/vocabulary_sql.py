"""Plain SQL statements of what the vocabulary jobs compute, in the DuckDB dialect."""

from __future__ import annotations

from wordbond.plans.reference_sql import PRECISE_LOG_LAMBDA, corpus_ctes

_ABOVE_CHANCE = "CAST(c12 AS HUGEINT) * n > CAST(c1 AS HUGEINT) * c2"

COLLOCATION_DICTIONARY_SQL = f"""WITH {corpus_ctes()},
w AS (SELECT lang, word, CAST(sum(cnt) AS BIGINT) AS c FROM unigrams GROUP BY lang, word),
p AS (SELECT lang, w1, w2, CAST(sum(c12) AS BIGINT) AS c12 FROM bigrams GROUP BY lang, w1, w2),
s AS (SELECT p.lang, w1, w2, a.c AS c1, b.c AS c2, c12,
             (SELECT CAST(sum(c) AS BIGINT) FROM w AS o WHERE o.lang = p.lang) AS n
      FROM p JOIN w AS a ON a.lang = p.lang AND a.word = w1 JOIN w AS b ON b.lang = p.lang AND b.word = w2),
g AS (SELECT *, -2 * ({PRECISE_LOG_LAMBDA}) AS g2 FROM s WHERE {_ABOVE_CHANCE}),
sides AS (
  SELECT lang, w1 AS word, 'after' AS side, w2 AS partner, c12, g2 FROM g WHERE g2 IS NOT NULL
  UNION ALL SELECT lang, w2, 'before', w1, c12, g2 FROM g WHERE g2 IS NOT NULL)
SELECT lang, word, side, CAST(row_number() OVER (PARTITION BY lang, word, side ORDER BY round(g2, 6) DESC, partner)
  AS INTEGER) AS rank, partner, c12, g2 FROM sides QUALIFY rank <= 10"""

DECADE_KEYWORDS_SQL = f"""WITH {corpus_ctes()},
s AS (SELECT u.lang, u.decade, u.word, u.cnt AS c12, t.n AS c1,
             (SELECT CAST(sum(cnt) AS BIGINT) FROM unigrams AS o WHERE o.lang = u.lang AND o.word = u.word) AS c2,
             (SELECT CAST(sum(n) AS BIGINT) FROM totals AS o WHERE o.lang = u.lang) AS n
      FROM unigrams AS u JOIN totals AS t USING (lang, decade)),
g AS (SELECT *, -2 * ({PRECISE_LOG_LAMBDA}) AS g2 FROM s WHERE {_ABOVE_CHANCE})
SELECT lang, decade, CAST(row_number() OVER (PARTITION BY lang, decade ORDER BY round(g2, 6) DESC, word)
  AS INTEGER) AS rank, word, c12 AS cnt, c2 AS total, g2 FROM g WHERE g2 IS NOT NULL QUALIFY rank <= 100"""

NEXT_WORD_MODEL_SQL = f"""WITH {corpus_ctes()},
p AS (SELECT lang, w1, w2, CAST(sum(occurrences) AS BIGINT) AS c12 FROM records WHERE w2 IS NOT NULL
      GROUP BY lang, w1, w2 HAVING sum(occurrences) > 0),
m AS (SELECT *, CAST(sum(c12) OVER v AS DOUBLE) AS c, count(*) OVER v AS f,
             count(*) OVER (PARTITION BY lang, w2) / count(*) OVER (PARTITION BY lang) AS share
      FROM p WINDOW v AS (PARTITION BY lang, w1))
SELECT lang, w1, w2, c12, (c12 - 0.75) / c + 0.75 * f / c * share AS prob, 0.75 * f / c AS backoff FROM m
UNION ALL SELECT DISTINCT lang, NULL, w2, CAST(NULL AS BIGINT), share, CAST(NULL AS DOUBLE) FROM m"""

VOCABULARY_DRIFT_SQL = f"""WITH {corpus_ctes()},
d AS (SELECT a.lang, a.decade AS decade_a, b.decade AS decade_b, a.n AS na, b.n AS nb
      FROM totals AS a JOIN totals AS b ON a.lang = b.lang AND a.decade < b.decade WHERE a.n > 0 AND b.n > 0),
both_sides AS (
  SELECT d.lang, decade_a, decade_b, word, cnt / na AS pa, 0.0 AS pb
  FROM d JOIN unigrams AS u ON u.lang = d.lang AND u.decade = decade_a WHERE cnt > 0
  UNION ALL SELECT d.lang, decade_a, decade_b, word, 0.0, cnt / nb
  FROM d JOIN unigrams AS u ON u.lang = d.lang AND u.decade = decade_b WHERE cnt > 0),
words AS (SELECT lang, decade_a, decade_b, word, sum(pa) AS pa, sum(pb) AS pb
          FROM both_sides GROUP BY lang, decade_a, decade_b, word)
SELECT lang, decade_a, decade_b, count(*) FILTER (WHERE pa > 0 AND pb > 0) AS shared_words,
  sum(CASE WHEN pa > 0 THEN pa * log2(2 * pa / (pa + pb)) ELSE 0 END
    + CASE WHEN pb > 0 THEN pb * log2(2 * pb / (pa + pb)) ELSE 0 END) / 2 AS divergence
FROM words GROUP BY lang, decade_a, decade_b"""

_SIDES = """SELECT *, ln(CAST(c12 AS DOUBLE) * n / (CAST(c1 AS DOUBLE) * c2)) AS weight FROM {stats} WHERE {above}"""

MEANING_SHIFT_SQL = f"""WITH {corpus_ctes()},
s AS ({_SIDES.format(stats="pair_stats", above=_ABOVE_CHANCE)}),
v AS (SELECT lang, decade, w1 AS word, 'after' AS side, w2 AS partner, weight FROM s
      UNION ALL SELECT lang, decade, w2, 'before', w1, weight FROM s),
d AS (SELECT lang, word, decade, sum(weight * weight) AS q,
             lag(decade) OVER (PARTITION BY lang, word ORDER BY decade) AS previous FROM v GROUP BY lang, word, decade)
SELECT d.lang, d.word, d.decade, d.previous, count(b.weight) AS shared,
       least(1.0, coalesce(sum(a.weight * b.weight), 0) / sqrt(any_value(d.q)) / sqrt(any_value(o.q))) AS similarity
FROM d JOIN d AS o ON o.lang = d.lang AND o.word = d.word AND o.decade = d.previous
JOIN v AS a ON a.lang = d.lang AND a.word = d.word AND a.decade = d.decade
LEFT JOIN v AS b ON b.lang = a.lang AND b.word = a.word AND b.decade = d.previous AND b.side = a.side AND b.partner = a.partner
GROUP BY d.lang, d.word, d.decade, d.previous"""

SIMILAR_WORDS_SQL = f"""WITH {corpus_ctes()},
w AS (SELECT lang, word, CAST(sum(cnt) AS BIGINT) AS c FROM unigrams GROUP BY lang, word),
p AS (SELECT lang, w1, w2, CAST(sum(c12) AS BIGINT) AS c12 FROM bigrams GROUP BY lang, w1, w2),
z AS (SELECT lang, CAST(sum(c) AS BIGINT) AS n FROM w GROUP BY lang),
t AS (SELECT p.lang, w1, w2, a.c AS c1, b.c AS c2, c12, n FROM p JOIN z ON z.lang = p.lang
      JOIN w AS a ON a.lang = p.lang AND a.word = w1 JOIN w AS b ON b.lang = p.lang AND b.word = w2),
s AS ({_SIDES.format(stats="t", above=_ABOVE_CHANCE)}),
v AS (SELECT lang, w1 AS word, 'after' AS side, w2 AS partner, weight FROM s
      UNION ALL SELECT lang, w2, 'before', w1, weight FROM s),
q AS (SELECT lang, word, sqrt(sum(weight * weight)) AS length FROM v GROUP BY lang, word),
d AS (SELECT a.lang, a.word, b.word AS similar_word, count(*) AS shared, sum(a.weight * b.weight) AS dot
      FROM v AS a JOIN v AS b ON a.lang = b.lang AND a.side = b.side AND a.partner = b.partner AND a.word <> b.word
      GROUP BY a.lang, a.word, b.word HAVING count(*) >= 3),
c AS (SELECT d.*, least(1.0, dot / x.length / y.length) AS similarity FROM d
      JOIN q AS x ON x.lang = d.lang AND x.word = d.word JOIN q AS y ON y.lang = d.lang AND y.word = similar_word)
SELECT lang, word, CAST(row_number() OVER (PARTITION BY lang, word ORDER BY round(similarity, 6) DESC, similar_word)
  AS INTEGER) AS rank, similar_word, shared, similarity FROM c WHERE round(similarity, 6) >= 0.1 QUALIFY rank <= 10"""

USAGE_TIMELINE_SQL = f"""WITH {corpus_ctes()},
y AS (SELECT lang, w1, w2, year, CAST(sum(occurrences) AS BIGINT) AS cnt FROM records GROUP BY lang, w1, w2, year),
t AS (SELECT lang, year, CAST(sum(cnt) AS BIGINT) AS total FROM y WHERE w2 IS NULL GROUP BY lang, year HAVING sum(cnt) > 0),
m AS (SELECT a.lang, a.year, count(*) AS years FROM t AS a JOIN t AS b ON a.lang = b.lang AND abs(a.year - b.year) <= 3
      GROUP BY a.lang, a.year)
SELECT y.lang, w1, w2, m.year, CAST(sum(CASE WHEN y.year = m.year THEN cnt ELSE 0 END) AS BIGINT) AS cnt,
       sum(CASE WHEN y.year = m.year THEN cnt / total ELSE 0 END) AS share, sum(cnt / total) / any_value(years) AS smoothed
FROM y JOIN t ON t.lang = y.lang AND t.year = y.year JOIN m ON m.lang = y.lang AND abs(m.year - y.year) <= 3
GROUP BY y.lang, w1, w2, m.year HAVING sum(cnt) > 0"""
