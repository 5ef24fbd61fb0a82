"""Plain SQL statements of what the corpus and scoring jobs compute.

They state each job's result as one SQL query over the raw tables (``ngram_lines``,
``stop_terms``, ``saved_stages``, ``step_log``) in the DuckDB dialect, written independently of
the DataFrame code: the likelihood ratio uses the textbook ``k ln x + (m-k) ln(1-x)`` form.
The test suite runs them on small tables and compares the jobs' rows with theirs.
"""

from __future__ import annotations

from wordbond.operators.stopwords import preset


def _values(words: tuple[str, ...]) -> str:
    quoted = ", ".join("('" + w.replace("'", "''") + "')" for w in words)
    return f"(VALUES {quoted}) AS t(word)"


def _lnl(k: str, m: str, x: str) -> str:
    """Stable ln L(k, m, x) = k ln x + (m-k) ln(1-x); a zero coefficient gives 0."""
    return (
        f"(CASE WHEN ({k}) = 0 THEN 0.0 ELSE ({k}) * ln({x}) END"
        f" + CASE WHEN ({m}) - ({k}) = 0 THEN 0.0 ELSE (({m}) - ({k})) * ln(1.0 - ({x})) END)"
    )


def _ln_direct(k: str, m: str, x: str) -> str:
    """ln of L formed in doubles first; ln 0 is -Infinity."""
    like = f"(pow({x}, {k}) * pow(1.0 - ({x}), ({m}) - ({k})))"
    return f"(CASE WHEN {like} = 0 THEN CAST('-inf' AS DOUBLE) ELSE ln({like}) END)"


_P = "(CAST(c2 AS DOUBLE) / n)"
_P1 = "(CAST(c12 AS DOUBLE) / c1)"
_P2 = "(CAST(c2 - c12 AS DOUBLE) / (n - c1))"
_DEFINED = "(c12 >= 0 AND c12 <= least(c1, c2) AND c1 > 0 AND c1 < n AND c1 + c2 - c12 <= n)"

STABLE_LOG_LAMBDA = (
    f"CASE WHEN {_DEFINED} THEN "
    f"{_lnl('c12', 'c1', _P)} + {_lnl('c2 - c12', 'n - c1', _P)}"
    f" - {_lnl('c12', 'c1', _P1)} - {_lnl('c2 - c12', 'n - c1', _P2)} END"
)

DIRECT_LOG_LAMBDA = (
    f"CASE WHEN {_DEFINED} THEN "
    f"{_ln_direct('c12', 'c1', _P)} + {_ln_direct('c2 - c12', 'n - c1', _P)}"
    f" - {_ln_direct('c12', 'c1', _P1)} - {_ln_direct('c2 - c12', 'n - c1', _P2)} END"
)

PRESET_KEPT = """
  SELECT * FROM records
  WHERE (lang = 'eng' AND w1 NOT IN (SELECT word FROM stop_eng)
         AND (w2 IS NULL OR w2 NOT IN (SELECT word FROM stop_eng)))
     OR (lang = 'heb' AND w1 NOT IN (SELECT word FROM stop_heb)
         AND (w2 IS NULL OR w2 NOT IN (SELECT word FROM stop_heb)))
"""

TABLE_KEPT = """
  SELECT * FROM records
  WHERE lang = 'eng' AND w1 NOT IN (SELECT word FROM listed)
    AND (w2 IS NULL OR w2 NOT IN (SELECT word FROM listed))
"""


def corpus_ctes(kept: str = PRESET_KEPT) -> str:
    """Common table expressions: parsed lines, records, kept records, counts, scores, top lists."""
    return f"""
listed AS (
  SELECT DISTINCT word FROM stop_terms
  WHERE lower(lang) IN ('eng', 'en') AND word IS NOT NULL AND word <> ''
),
stop_eng AS (SELECT word FROM {_values(preset('eng'))}),
stop_heb AS (SELECT word FROM {_values(preset('heb'))}),
split_lines AS (
  SELECT line_id, lang, gram, landed_at, value,
         string_split(regexp_replace(value, chr(9) || '+$', ''), chr(9)) AS f
  FROM ngram_lines
),
parsed AS (
  SELECT *, f[1] AS ngram, string_split(f[1], ' ') AS ws, f[2] AS y, f[3] AS c, len(f) AS nf
  FROM split_lines
),
checked AS (
  SELECT *,
    CASE WHEN nf < 3 THEN 'fields'
         WHEN NOT (len(ws) <= 2 AND ws[1] <> '' AND (len(ws) = 1 OR ws[2] <> '')) THEN 'words'
         WHEN NOT (regexp_full_match(y, '[0-9]+') AND coalesce(TRY_CAST(y AS BIGINT) <= 2147483647, false))
              THEN 'year'
         WHEN NOT (regexp_full_match(c, '[0-9]+') AND TRY_CAST(c AS BIGINT) IS NOT NULL) THEN 'count'
    END AS reason
  FROM parsed
),
records AS (
  SELECT DISTINCT ON (line_id) line_id, lang, landed_at, ngram, ws[1] AS w1,
         CASE WHEN len(ws) = 2 THEN ws[2] END AS w2,
         CAST(y AS INTEGER) AS year,
         CAST(CAST(y AS INTEGER) - CAST(y AS INTEGER) % 10 AS INTEGER) AS decade,
         CAST(c AS BIGINT) AS occurrences
  FROM checked WHERE reason IS NULL
),
kept AS ({kept}),
counts AS (
  SELECT lang, decade, w1, w2, CAST(sum(occurrences) AS BIGINT) AS cnt
  FROM kept GROUP BY lang, decade, w1, w2
),
unigrams AS (SELECT lang, decade, w1 AS word, cnt FROM counts WHERE w2 IS NULL),
bigrams AS (SELECT lang, decade, w1, w2, cnt AS c12 FROM counts WHERE w2 IS NOT NULL),
totals AS (SELECT lang, decade, CAST(sum(cnt) AS BIGINT) AS n FROM unigrams GROUP BY lang, decade),
pair_stats AS (
  SELECT b.lang, b.decade, b.w1, b.w2, u1.cnt AS c1, u2.cnt AS c2, b.c12, t.n
  FROM bigrams b
  JOIN unigrams u1 ON u1.lang = b.lang AND u1.decade = b.decade AND u1.word = b.w1
  JOIN unigrams u2 ON u2.lang = b.lang AND u2.decade = b.decade AND u2.word = b.w2
  JOIN totals t ON t.lang = b.lang AND t.decade = b.decade
),
stable AS (
  SELECT *, ({STABLE_LOG_LAMBDA}) + 0.0 AS log_lambda FROM pair_stats
),
stable_scored AS (SELECT *, -2.0 * log_lambda + 0.0 AS g2 FROM stable),
direct AS (
  SELECT *, ({DIRECT_LOG_LAMBDA}) AS log_lambda FROM pair_stats
),
direct_scored AS (
  SELECT *, -2.0 * log_lambda AS g2,
         CASE WHEN log_lambda IS NULL THEN 'undefined'
              WHEN isnan(log_lambda) THEN 'nan'
              WHEN log_lambda = CAST('-inf' AS DOUBLE) THEN '-inf'
              ELSE 'finite' END AS kind
  FROM direct
),
top_g2 AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY lang, decade
                 ORDER BY round(g2, 6) + 0.0 DESC, w1, w2) AS INTEGER) AS rank,
         w1 || ' ' || w2 AS phrase
  FROM stable_scored WHERE log_lambda IS NOT NULL
  QUALIFY rank <= 100
),
top_ll AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY lang, decade
                 ORDER BY round(log_lambda, 6) + 0.0 DESC, w1, w2) AS INTEGER) AS rank,
         w1 || ' ' || w2 AS phrase
  FROM direct_scored WHERE kind IN ('finite', '-inf')
  QUALIFY rank <= 100
)
"""


def _with(select: str, kept: str = PRESET_KEPT) -> str:
    return f"WITH {corpus_ctes(kept)}\n{select}"


RECORDS_SQL = _with(
    "SELECT line_id, lang, landed_at, ngram, w1, w2, year, decade, occurrences FROM records"
)
MALFORMED_LINES_SQL = _with(
    "SELECT DISTINCT ON (line_id) line_id, lang, value, reason FROM checked WHERE reason IS NOT NULL"
)
HEBREW_LINES_SQL = "SELECT line_id, lang, gram, landed_at, value FROM ngram_lines WHERE lang = 'heb'"
ENGLISH_LINES_SQL = "SELECT line_id, lang, gram, landed_at, value FROM ngram_lines WHERE lang = 'eng'"
DECADE_BUCKETS_SQL = _with(
    "SELECT lang, decade, year, CAST(count(*) AS BIGINT) AS records,"
    " CAST(sum(occurrences) AS BIGINT) AS occurrences FROM records GROUP BY lang, decade, year"
)
ENGLISH_KEPT_SQL = _with(
    "SELECT line_id, lang, landed_at, ngram, w1, w2, year, decade, occurrences FROM kept WHERE lang = 'eng'"
)
HEBREW_KEPT_SQL = _with(
    "SELECT line_id, lang, landed_at, ngram, w1, w2, year, decade, occurrences FROM kept WHERE lang = 'heb'"
)
TABLE_STOP_LIST_KEPT_SQL = _with(
    "SELECT line_id, lang, landed_at, ngram, w1, w2, year, decade, occurrences FROM kept", TABLE_KEPT
)
REPLAYED_RECORDS_SQL = (
    "SELECT line_id, min(lang) AS lang, CAST(count(*) AS BIGINT) AS copies, min(landed_at) AS first_landed_at"
    " FROM ngram_lines GROUP BY line_id HAVING count(*) > 1"
)
NGRAM_COUNTS_SQL = _with("SELECT lang, decade, w1, w2, cnt FROM counts")
WITHDRAWN_DELIVERY_COUNTS_SQL = NGRAM_COUNTS_SQL.replace("WITH", """WITH ngram_lines AS (
  SELECT * FROM main.ngram_lines
  WHERE landed_at < TIMESTAMP '2026-02-02 00:10:00' OR landed_at >= TIMESTAMP '2026-02-02 00:20:00'),""", 1)
UNIGRAM_COUNTS_SQL = _with("SELECT lang, decade, word, cnt FROM unigrams")
BIGRAM_COUNTS_SQL = _with("SELECT lang, decade, w1, w2, c12 FROM bigrams")
DECADE_TOTALS_SQL = _with("SELECT lang, decade, n FROM totals")
FIRST_COUNT_SQL = _with(
    "SELECT b.lang, b.decade, b.w1, b.w2, b.c12, u1.cnt AS c1 FROM bigrams b"
    " JOIN unigrams u1 ON u1.lang = b.lang AND u1.decade = b.decade AND u1.word = b.w1"
)
SECOND_COUNT_SQL = _with(
    "SELECT b.lang, b.decade, b.w1, b.w2, b.c12, u1.cnt AS c1, u2.cnt AS c2 FROM bigrams b"
    " JOIN unigrams u1 ON u1.lang = b.lang AND u1.decade = b.decade AND u1.word = b.w1"
    " JOIN unigrams u2 ON u2.lang = b.lang AND u2.decade = b.decade AND u2.word = b.w2"
)
PAIR_STATS_SQL = _with("SELECT lang, decade, w1, w2, c1, c2, c12, n FROM pair_stats")
ENGLISH_COUNT_STAGE_SQL = _with(
    "SELECT 'ngram' AS kind, decade, w1, w2, cnt FROM counts WHERE lang = 'eng'"
    " UNION ALL SELECT 'total' AS kind, decade, NULL, NULL, n FROM totals WHERE lang = 'eng'"
)
DECADE_VOCABULARY_SQL = _with(
    """, w AS (SELECT lang, decade, CAST(count(*) AS BIGINT) AS words FROM unigrams GROUP BY lang, decade),
p AS (SELECT lang, decade, CAST(count(*) AS BIGINT) AS pairs, CAST(sum(c12) AS BIGINT) AS po
      FROM bigrams GROUP BY lang, decade),
k AS (SELECT lang, decade FROM w UNION SELECT lang, decade FROM p)
SELECT k.lang, k.decade, coalesce(w.words, 0) AS words, coalesce(p.pairs, 0) AS pairs,
       coalesce(t.n, 0) AS n, coalesce(p.po, 0) AS pair_occurrences
FROM k LEFT JOIN w USING (lang, decade) LEFT JOIN p USING (lang, decade)
LEFT JOIN totals t USING (lang, decade)"""
)
TOP_WORDS_SQL = _with(
    "SELECT lang, decade, CAST(row_number() OVER (PARTITION BY lang, decade ORDER BY cnt DESC, word) AS INTEGER)"
    " AS rank, word, cnt FROM unigrams QUALIFY rank <= 20"
)
RESERVED_TOKENS_SQL = _with("SELECT line_id, lang, ngram, decade FROM kept WHERE w1 = '*' OR w2 = '*'")
STABLE_SCORES_SQL = _with(
    "SELECT lang, decade, w1, w2, c1, c2, c12, n, log_lambda, g2 FROM stable_scored"
)
DIRECT_SCORES_SQL = _with(
    "SELECT lang, decade, w1, w2, c1, c2, c12, n, log_lambda, g2, kind FROM direct_scored"
)
DEFINED_SCORES_SQL = _with(
    "SELECT lang, decade, w1, w2, c1, c2, c12, n, log_lambda, g2, kind FROM direct_scored"
    " WHERE kind IN ('finite', '-inf')"
)
LABELLED_PAIRS_SQL = _with(
    "SELECT lang, decade, w1, w2, c1, c2, c12, n, log_lambda, g2, w1 || ' ' || w2 AS phrase"
    " FROM stable_scored WHERE log_lambda IS NOT NULL"
)
TOP_BY_G2_SQL = _with(
    "SELECT lang, decade, w1, w2, c1, c2, c12, n, log_lambda, g2, rank, phrase FROM top_g2"
)
TOP_BY_LOG_LAMBDA_SQL = _with(
    "SELECT lang, decade, w1, w2, c1, c2, c12, n, log_lambda, g2, rank, phrase, kind FROM top_ll"
)
ENGLISH_TOP_BY_G2_SQL = _with(
    "SELECT lang, decade, w1, w2, c1, c2, c12, n, log_lambda, g2, rank, phrase FROM top_g2 WHERE lang = 'eng'"
)
def _excess(x: str) -> str:
    """(1+x) ln(1+x) - x, by its power series near 0."""
    series = f"({x}) * ({x}) * (0.5 - ({x}) * (1.0/6 - ({x}) * (1.0/12 - ({x}) * (1.0/20 - ({x}) * (1.0/30 - ({x}) / 42)))))"
    return f"(CASE WHEN abs({x}) < 0.001 THEN {series} ELSE (1 + ({x})) * ln(1 + ({x})) - ({x}) END)"


def _cell(observed: str, row: str, column: str, sign: str) -> str:
    margin = f"(CAST({row} AS DOUBLE) * CAST({column} AS DOUBLE))"
    x = f"({sign} * CAST(CAST(c12 AS HUGEINT) * n - CAST(c1 AS HUGEINT) * c2 AS DOUBLE) / {margin})"
    return f"(CASE WHEN {observed} = 0 THEN {margin} / n ELSE {margin} / n * {_excess(x)} END)"


# The stable score as a sum of non-negative terms E h(O/E - 1) with an exact determinant: the
# precise value against which the direct arithmetic's distortion is measured.
PRECISE_LOG_LAMBDA = (
    f"CASE WHEN {_DEFINED} THEN -({_cell('c12', 'c1', 'c2', '1')} + {_cell('c1 - c12', 'c1', 'n - c2', '-1')}"
    f" + {_cell('c2 - c12', 'n - c1', 'c2', '-1')} + {_cell('n - c1 - c2 + c12', 'n - c1', 'n - c2', '1')}) END"
)

DIRECT_VS_STABLE_SQL = _with(
    f""", precise AS (SELECT lang, decade, w1, w2, ({PRECISE_LOG_LAMBDA}) + 0.0 AS log_lambda FROM pair_stats)
SELECT d.lang, d.decade, CAST(count(*) AS BIGINT) AS pairs,
  CAST(count(*) FILTER (WHERE d.kind = 'undefined') AS BIGINT) AS undefined,
  CAST(count(*) FILTER (WHERE d.kind = 'nan') AS BIGINT) AS nan,
  CAST(count(*) FILTER (WHERE d.kind = '-inf') AS BIGINT) AS neg_inf,
  CAST(count(*) FILTER (WHERE d.kind = 'finite') AS BIGINT) AS finite,
  CAST(count(*) FILTER (WHERE d.kind = 'finite' AND s.log_lambda <> 0
        AND abs(d.log_lambda - s.log_lambda) > 1e-6 * abs(s.log_lambda))
       AS BIGINT) AS differ
FROM direct_scored d JOIN precise s USING (lang, decade, w1, w2)
GROUP BY d.lang, d.decade"""
)
RANK_AGREEMENT_SQL = _with(
    """, keys AS (SELECT lang, decade FROM top_g2 UNION SELECT lang, decade FROM top_ll)
SELECT k.lang, k.decade,
  (SELECT CAST(count(*) AS BIGINT) FROM top_g2 g WHERE g.lang = k.lang AND g.decade = k.decade) AS g2_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM top_ll l WHERE l.lang = k.lang AND l.decade = k.decade) AS ll_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM top_g2 g JOIN top_ll l USING (lang, decade, w1, w2)
     WHERE g.lang = k.lang AND g.decade = k.decade) AS shared
FROM keys k"""
)


def _report(top: str, lang: str) -> str:
    return _with(
        f"SELECT decade, rank, w1, w2, phrase, c1, c2, c12, n, log_lambda, g2 FROM {top} WHERE lang = '{lang}'"
    )


ENGLISH_COLLOCATIONS_SQL = _report("top_g2", "eng")
ENGLISH_COLLOCATIONS_COMPAT_SQL = _report("top_ll", "eng")
HEBREW_COLLOCATIONS_SQL = _report("top_g2", "heb")
HEBREW_COLLOCATIONS_COMPAT_SQL = _report("top_ll", "heb")
HEBREW_REPORT_LINES_SQL = f"SELECT decade, rank, phrase, log_lambda FROM ({HEBREW_COLLOCATIONS_COMPAT_SQL})"
ENGLISH_1990_REPORT_SQL = _with(
    "SELECT decade, rank, w1, w2, phrase, c1, c2, c12, n, log_lambda, g2 FROM top_g2"
    " WHERE lang = 'eng' AND decade = 1990"
)
NEW_TOP_PAIRS_SQL = _with(
    """SELECT t.decade, t.rank, t.w1, t.w2, t.g2 FROM top_g2 t
WHERE t.lang = 'eng' AND NOT EXISTS (
  SELECT 1 FROM top_g2 p WHERE p.lang = 'eng' AND p.decade = t.decade - 10 AND p.w1 = t.w1 AND p.w2 = t.w2)"""
)
PAIR_TRENDS_SQL = _with(
    """, top_pairs AS (SELECT DISTINCT w1, w2 FROM top_g2 WHERE lang = 'eng')
SELECT s.w1, s.w2, s.decade, s.c12, s.g2,
  EXISTS (SELECT 1 FROM top_g2 t WHERE t.lang = 'eng' AND t.decade = s.decade AND t.w1 = s.w1 AND t.w2 = s.w2)
    AS in_top
FROM stable_scored s JOIN top_pairs USING (w1, w2) WHERE s.lang = 'eng'"""
)
CORPUS_PROFILE_SQL = _with(
    """, per_line AS (
  SELECT line_id, min(lang) AS lang, min(gram) AS gram, count(*) AS copies,
         bool_or(reason IS NOT NULL) AS bad
  FROM checked GROUP BY line_id
)
SELECT p.lang, p.gram, CAST(sum(p.copies) AS BIGINT) AS rows_read, CAST(count(*) AS BIGINT) AS records,
  CAST(count(*) FILTER (WHERE p.bad) AS BIGINT) AS malformed,
  CAST(count(*) FILTER (WHERE NOT p.bad AND r.w2 IS NULL) AS BIGINT) AS one_word,
  CAST(count(*) FILTER (WHERE NOT p.bad AND r.w2 IS NOT NULL) AS BIGINT) AS two_word,
  min(r.year) AS min_year, max(r.year) AS max_year, CAST(sum(r.occurrences) AS BIGINT) AS occurrences
FROM per_line p LEFT JOIN records r USING (line_id)
GROUP BY p.lang, p.gram"""
)
LATE_RECORDS_SQL = """
WITH one AS (SELECT DISTINCT ON (line_id) line_id, lang, landed_at FROM ngram_lines),
ahead AS (
  SELECT *, max(landed_at) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS a
  FROM one
)
SELECT line_id, lang, landed_at,
       CAST((epoch_us(a) - epoch_us(landed_at)) // 1000000 AS BIGINT) AS lag_seconds
FROM ahead WHERE epoch_us(a) - epoch_us(landed_at) > CAST(3600000000 AS BIGINT)
"""
ENGLISH_TABLE_STOPS_COLLOCATIONS_SQL = _with(
    "SELECT decade, rank, w1, w2, phrase, c1, c2, c12, n, log_lambda, g2 FROM top_g2 WHERE lang = 'eng'",
    TABLE_KEPT,
)


# ---- saved stages -------------------------------------------------------------------------------

_COUNTS_RE = r"^(.*), (-?\d+)\t(-?\d+)$"
_PAIRS_C1_RE = r"^([^ ]+), ([^ ]+), (-?\d+)\t(-?\d+), (-?\d+), (-?\d+)$"
_PAIR_STATS_RE = r"^([^ ]+), ([^ ]+), (-?\d+)\t(-?\d+), (-?\d+), (-?\d+), (-?\d+)$"


def _grp(pattern: str, i: int, numeric: bool = True) -> str:
    g = f"regexp_extract(value, '{pattern}', {i})"
    return f"TRY_CAST({g} AS BIGINT)" if numeric else g


STAGE_CTES = f"""
stage_one AS (SELECT DISTINCT ON (line_id) line_id, run_id, stage, value FROM saved_stages),
counts_m AS (
  SELECT line_id, run_id, {_grp(_COUNTS_RE, 1, False)} AS k, {_grp(_COUNTS_RE, 2)} AS d, {_grp(_COUNTS_RE, 3)} AS c
  FROM stage_one WHERE stage = 'counts' AND regexp_full_match(value, '{_COUNTS_RE}')
),
counts_v AS (
  SELECT line_id, run_id, k, d, c, string_split(k, ' ') AS ws FROM counts_m
  WHERE d IS NOT NULL AND c IS NOT NULL AND c >= 0
),
counts_ok AS (
  SELECT line_id, run_id,
         CASE WHEN k = '*' THEN 'total' WHEN len(ws) = 1 THEN 'word' ELSE 'pair' END AS kind,
         CAST(d * 10 AS INTEGER) AS decade,
         CASE WHEN k <> '*' THEN ws[1] END AS w1,
         CASE WHEN k <> '*' AND len(ws) = 2 THEN ws[2] END AS w2, c
  FROM counts_v
  WHERE k = '*' OR (len(ws) <= 2 AND ws[1] <> '' AND (len(ws) = 1 OR ws[2] <> ''))
),
read_counts AS (
  SELECT run_id, kind, decade, w1, w2, CAST(sum(c) AS BIGINT) AS cnt FROM counts_ok
  GROUP BY run_id, kind, decade, w1, w2
),
pc_m AS (
  SELECT line_id, run_id, {_grp(_PAIRS_C1_RE, 1, False)} AS a, {_grp(_PAIRS_C1_RE, 2, False)} AS b,
         {_grp(_PAIRS_C1_RE, 3)} AS d, {_grp(_PAIRS_C1_RE, 4)} AS x, {_grp(_PAIRS_C1_RE, 5)} AS y,
         {_grp(_PAIRS_C1_RE, 6)} AS z
  FROM stage_one WHERE stage = 'pairs_c1' AND regexp_full_match(value, '{_PAIRS_C1_RE}')
),
pc_k AS (
  SELECT *, CASE
      WHEN a = '*' AND b = '*' AND x >= 0 AND y = -1 AND z = -1 THEN 'total'
      WHEN a = '*' AND b <> '*' AND x = -1 AND z = -1 AND y >= 0 THEN 'word'
      WHEN a <> '*' AND b <> '*' AND x >= 0 AND y = -1 AND z >= 0 THEN 'pair' END AS kind
  FROM pc_m WHERE d IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL
),
read_pairs_c1 AS (
  SELECT line_id, run_id, kind, CAST(d * 10 AS INTEGER) AS decade,
         CASE WHEN kind = 'pair' THEN a END AS w1,
         CASE WHEN kind IN ('pair', 'word') THEN b END AS w2,
         CASE WHEN kind = 'pair' THEN x END AS c1,
         CASE WHEN kind = 'pair' THEN z END AS c12,
         CASE WHEN kind = 'word' THEN y END AS cnt,
         CASE WHEN kind = 'total' THEN x END AS n
  FROM pc_k WHERE kind IS NOT NULL
),
ps_m AS (
  SELECT line_id, run_id, {_grp(_PAIR_STATS_RE, 1, False)} AS w1, {_grp(_PAIR_STATS_RE, 2, False)} AS w2,
         {_grp(_PAIR_STATS_RE, 3)} AS d, {_grp(_PAIR_STATS_RE, 4)} AS c1, {_grp(_PAIR_STATS_RE, 5)} AS c2,
         {_grp(_PAIR_STATS_RE, 6)} AS c12, {_grp(_PAIR_STATS_RE, 7)} AS n
  FROM stage_one WHERE stage = 'pair_stats' AND regexp_full_match(value, '{_PAIR_STATS_RE}')
),
read_pair_stats AS (
  SELECT line_id, run_id, CAST(d * 10 AS INTEGER) AS decade, w1, w2, c1, c2, c12, n FROM ps_m
  WHERE d IS NOT NULL AND c1 >= 0 AND c2 >= 0 AND c12 >= 0 AND n >= 0
),
rc_pairs AS (
  SELECT p.run_id, p.decade, p.w1, p.w2, a.cnt AS c1, b.cnt AS c2, p.cnt AS c12, t.cnt AS n
  FROM read_counts p
  JOIN read_counts a ON a.kind = 'word' AND a.run_id = p.run_id AND a.decade = p.decade AND a.w1 = p.w1
  JOIN read_counts b ON b.kind = 'word' AND b.run_id = p.run_id AND b.decade = p.decade AND b.w1 = p.w2
  JOIN read_counts t ON t.kind = 'total' AND t.run_id = p.run_id AND t.decade = p.decade
  WHERE p.kind = 'pair'
),
pc_words AS (
  SELECT run_id, decade, w2, sum(cnt) AS c2 FROM read_pairs_c1 WHERE kind = 'word' GROUP BY run_id, decade, w2
),
pc_totals AS (SELECT run_id, decade, sum(n) AS n FROM read_pairs_c1 WHERE kind = 'total' GROUP BY run_id, decade),
pc_pairs AS (
  SELECT p.run_id, p.decade, p.w1, p.w2, p.c1, CAST(w.c2 AS BIGINT) AS c2, p.c12, CAST(t.n AS BIGINT) AS n
  FROM read_pairs_c1 p JOIN pc_words w USING (run_id, decade, w2) JOIN pc_totals t USING (run_id, decade)
  WHERE p.kind = 'pair'
)
"""


def _stage_with(select: str) -> str:
    return f"WITH {STAGE_CTES}\n{select}"


def _resume(source: str) -> str:
    return _stage_with(
        f""", scored AS (
  SELECT *, ({STABLE_LOG_LAMBDA}) + 0.0 AS log_lambda FROM {source}
), ranked AS (
  SELECT *, -2.0 * log_lambda + 0.0 AS g2, w1 || ' ' || w2 AS phrase FROM scored WHERE log_lambda IS NOT NULL
)
SELECT run_id, decade, CAST(row_number() OVER (PARTITION BY run_id, decade
         ORDER BY round(g2, 6) + 0.0 DESC, w1, w2, c1, c2, c12) AS INTEGER) AS rank,
       w1, w2, phrase, c1, c2, c12, n, log_lambda, g2
FROM ranked QUALIFY rank <= 100"""
    )


READ_COUNTS_SQL = _stage_with("SELECT run_id, kind, decade, w1, w2, cnt FROM read_counts")
READ_PAIRS_C1_SQL = _stage_with(
    "SELECT line_id, run_id, kind, decade, w1, w2, c1, c12, cnt, n FROM read_pairs_c1"
)
READ_PAIR_STATS_SQL = _stage_with(
    "SELECT line_id, run_id, decade, w1, w2, c1, c2, c12, n FROM read_pair_stats"
)
STAGE_QUARANTINE_SQL = _stage_with(
    """SELECT line_id, run_id, stage, value FROM stage_one
WHERE line_id NOT IN (SELECT line_id FROM counts_ok)
  AND line_id NOT IN (SELECT line_id FROM read_pairs_c1)
  AND line_id NOT IN (SELECT line_id FROM read_pair_stats)"""
)
INCONSISTENT_PAIR_STATS_SQL = _stage_with(
    """SELECT line_id, run_id, decade, w1, w2,
  CASE WHEN c12 > c1 THEN 'c12>c1' WHEN c12 > c2 THEN 'c12>c2' WHEN c1 >= n THEN 'c1>=n'
       WHEN c1 = 0 THEN 'c1=0' WHEN c1 + c2 - c12 > n THEN 'union>n' END AS reason
FROM read_pair_stats
WHERE c12 > c1 OR c12 > c2 OR c1 >= n OR c1 = 0 OR c1 + c2 - c12 > n"""
)
FIRST_COUNT_STAGE_SQL = _stage_with(
    """SELECT p.run_id, p.w1 || ', ' || p.w2 || ', ' || CAST(p.decade // 10 AS VARCHAR) || chr(9)
         || CAST(a.cnt AS VARCHAR) || ', -1, ' || CAST(p.cnt AS VARCHAR) AS value
FROM read_counts p JOIN read_counts a ON a.kind = 'word' AND a.run_id = p.run_id AND a.decade = p.decade
  AND a.w1 = p.w1
WHERE p.kind = 'pair'
UNION ALL
SELECT run_id, '*, ' || w1 || ', ' || CAST(decade // 10 AS VARCHAR) || chr(9) || '-1, '
       || CAST(cnt AS VARCHAR) || ', -1' FROM read_counts WHERE kind = 'word'
UNION ALL
SELECT run_id, '*, *, ' || CAST(decade // 10 AS VARCHAR) || chr(9) || CAST(cnt AS VARCHAR) || ', -1, -1'
FROM read_counts WHERE kind = 'total'"""
)
SECOND_COUNT_STAGE_SQL = _stage_with(
    """SELECT run_id, w1 || ', ' || w2 || ', ' || CAST(decade // 10 AS VARCHAR) || chr(9)
  || CAST(c1 AS VARCHAR) || ', ' || CAST(c2 AS VARCHAR) || ', ' || CAST(c12 AS VARCHAR) || ', '
  || CAST(n AS VARCHAR) AS value
FROM pc_pairs"""
)
SCORE_STAGE_SQL = _stage_with(
    f""", scored AS (
  SELECT *, ({DIRECT_LOG_LAMBDA}) AS log_lambda FROM read_pair_stats
), kept AS (
  SELECT * FROM scored WHERE log_lambda IS NOT NULL AND NOT isnan(log_lambda)
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY run_id, decade
           ORDER BY round(log_lambda, 6) + 0.0 DESC, w1, w2, c1, c2, c12) AS INTEGER) AS rank
  FROM kept QUALIFY rank <= 100
)
SELECT run_id, decade, rank, w1 || ' ' || w2 AS phrase, log_lambda,
       CAST(decade AS VARCHAR) || chr(9) || w1 || ' ' || w2 || ' : ' || CAST(log_lambda AS VARCHAR) AS value
FROM ranked"""
)
RESUME_FROM_COUNTS_SQL = _resume("rc_pairs")
RESUME_FROM_PAIRS_C1_SQL = _resume("pc_pairs")
RESUME_FROM_PAIR_STATS_SQL = _resume("read_pair_stats")

# ---- step log -----------------------------------------------------------------------------------

STEP_CTES = """
ev AS (
  SELECT DISTINCT ON (event_id) event_id, run_id, lang, step, lower(trim(status)) AS status, logged_at, message
  FROM step_log
),
ev_ok AS (SELECT * FROM ev WHERE status IS NOT NULL),
step_no AS (
  SELECT * FROM (VALUES ('count', 0), ('first_count', 1), ('second_count', 2), ('score', 3)) AS s(step, pos)
)
"""

RUN_STATUS_SQL = f"""WITH {STEP_CTES}
SELECT run_id, step, arg_max(status, (logged_at, event_id)) AS status, max(logged_at) AS last_at,
       CAST(count(DISTINCT event_id) FILTER (WHERE status = 'started') AS BIGINT) AS attempts
FROM ev_ok GROUP BY run_id, step"""

FAILED_STEPS_SQL = f"""WITH {STEP_CTES}
SELECT event_id, run_id, lang, step, logged_at, message FROM ev_ok WHERE status = 'failed'"""

RESTART_POINT_SQL = f"""WITH {STEP_CTES},
done AS (
  SELECT e.run_id, max(s.pos) AS pos FROM ev_ok e JOIN step_no s USING (step)
  WHERE e.status = 'succeeded' GROUP BY e.run_id
),
runs AS (
  SELECT run_id, min(lang) AS lang, CAST(count(*) FILTER (WHERE status = 'failed') AS BIGINT) AS failures
  FROM ev GROUP BY run_id
)
SELECT r.run_id, r.lang, s1.step AS last_done,
       CASE WHEN d.pos IS NULL THEN 'count' ELSE s2.step END AS next_step, r.failures
FROM runs r LEFT JOIN done d USING (run_id)
LEFT JOIN step_no s1 ON s1.pos = d.pos LEFT JOIN step_no s2 ON s2.pos = d.pos + 1"""

WRITE_STAGE_HEBREW_SQL = _with(
    """SELECT w1 || coalesce(' ' || w2, '') || ', ' || CAST(decade // 10 AS VARCHAR) || chr(9)
       || CAST(cnt AS VARCHAR) AS value FROM counts WHERE lang = 'heb'
UNION ALL
SELECT '*, ' || CAST(decade // 10 AS VARCHAR) || chr(9) || CAST(n AS VARCHAR) FROM totals WHERE lang = 'heb'"""
)


def _ranked_cte(name: str, source: str) -> str:
    return f""", {name}_s AS (
  SELECT *, ({STABLE_LOG_LAMBDA}) + 0.0 AS log_lambda FROM {source}
), {name} AS (
  SELECT run_id, decade, CAST(row_number() OVER (PARTITION BY run_id, decade
           ORDER BY round(-2.0 * log_lambda + 0.0, 6) + 0.0 DESC, w1, w2, c1, c2, c12) AS INTEGER) AS rank,
         w1, w2, w1 || ' ' || w2 AS phrase, c1, c2, c12, n, log_lambda, -2.0 * log_lambda + 0.0 AS g2
  FROM {name}_s WHERE log_lambda IS NOT NULL QUALIFY rank <= 100
)"""


RESTART_RUNS_SQL = f"""WITH {corpus_ctes()}, {STAGE_CTES}, {STEP_CTES},
done AS (
  SELECT e.run_id, max(s.pos) AS pos FROM ev_ok e JOIN step_no s USING (step)
  WHERE e.status = 'succeeded' GROUP BY e.run_id
),
points AS (
  SELECT r.run_id, min(r.lang) AS lang, max(d.pos) AS pos FROM ev r LEFT JOIN done d USING (run_id)
  GROUP BY r.run_id
)
{_ranked_cte('from_counts', "rc_pairs WHERE run_id IN (SELECT run_id FROM points WHERE pos = 0)")}
{_ranked_cte('from_pairs_c1', "pc_pairs WHERE run_id IN (SELECT run_id FROM points WHERE pos = 1)")}
{_ranked_cte('from_stats', "read_pair_stats WHERE run_id IN (SELECT run_id FROM points WHERE pos = 2)")}
SELECT * FROM from_counts
UNION ALL SELECT * FROM from_pairs_c1
UNION ALL SELECT * FROM from_stats
UNION ALL
SELECT p.run_id, t.decade, t.rank, t.w1, t.w2, t.phrase, t.c1, t.c2, t.c12, t.n, t.log_lambda, t.g2
FROM points p JOIN top_g2 t ON t.lang = p.lang WHERE p.pos IS NULL"""
