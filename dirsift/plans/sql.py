"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is a complete query over the source tables registered as views
under their own names (outlets, outlet_lines, chat_questions, ...).  The tests
run them in DuckDB and compare with the Spark jobs.
"""

from __future__ import annotations

from dirsift.functions.text import MISSING_TOKENS, WHITESPACE
from dirsift.operators.entities import LOOKUP_KEYWORDS

_WS = " || ".join(f"chr({ord(c)})" for c in WHITESPACE)
_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
_DATA = ("s_no", "name", "location", "address", "district", "state", "bank", "pincode")


def _clean(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR {c} IN ({_TOKENS}) THEN NULL ELSE trim({c}, {_WS}) END AS {c}"


# The cleaned directory: tokens to null, values trimmed, all-null rows dropped.
_CLEANED = (
    "SELECT * FROM (SELECT row_id, " + ", ".join(_clean(c) for c in _DATA) + " FROM outlets) "
    "WHERE NOT (" + " AND ".join(f"{c} IS NULL" for c in _DATA) + ")"
)
_WITH = f"WITH d AS ({_CLEANED})\n"

CLEANED_DIRECTORY_SQL = _WITH + "SELECT * FROM d"

OVERVIEW_METRICS_SQL = _WITH + """
SELECT count(*) AS n_outlets, count(DISTINCT state) AS n_states,
       count(DISTINCT district) AS n_districts, count(DISTINCT bank) AS n_banks
FROM d"""


def _top(col: str, k: int) -> str:
    return _WITH + f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY n DESC, {col}) AS INTEGER) AS rank, {col}, n
  FROM (SELECT {col}, count(*) AS n FROM d WHERE {col} IS NOT NULL GROUP BY {col})
) WHERE rank <= {k}"""


TOP_STATES_SQL = _top("state", 10)
TOP_DISTRICTS_SQL = _top("district", 10)

TOP_STATE_LABELS_SQL = (
    "SELECT rank, state || ': ' || CAST(n AS VARCHAR) || ' outlets' AS label FROM ("
    + _top("state", 5) + ")")

BANK_SHARE_SQL = _WITH + """
SELECT bank, n, n / sum(n) OVER () AS share,
       CAST(row_number() OVER (ORDER BY n DESC, bank) AS INTEGER) AS rank
FROM (SELECT bank, count(*) AS n FROM d WHERE bank IS NOT NULL GROUP BY bank)"""

BANK_SHARE_BY_STATE_SQL = _WITH + """
SELECT state, bank, n, n / sum(n) OVER (PARTITION BY state) AS share,
       CAST(row_number() OVER (PARTITION BY state ORDER BY n DESC, bank) AS INTEGER) AS rank
FROM (SELECT state, bank, count(*) AS n FROM d
      WHERE state IS NOT NULL AND bank IS NOT NULL GROUP BY state, bank)"""

DISTRICT_COUNTS_BY_STATE_SQL = _WITH + """
SELECT state, count(*) AS n_outlets, count(DISTINCT district) AS n_districts,
       count(DISTINCT bank) AS n_banks
FROM d WHERE state IS NOT NULL GROUP BY state"""

TOP_DISTRICTS_PER_STATE_SQL = _WITH + """
SELECT state, rank, district, n FROM (
  SELECT state, district, n,
         CAST(row_number() OVER (PARTITION BY state ORDER BY n DESC, district) AS INTEGER) AS rank
  FROM (SELECT state, district, count(*) AS n FROM d
        WHERE state IS NOT NULL AND district IS NOT NULL GROUP BY state, district)
) WHERE rank <= 3"""

FACET_LISTS_SQL = _WITH + """
SELECT facet, CAST(row_number() OVER (PARTITION BY facet ORDER BY value) AS INTEGER) AS position, value
FROM (SELECT DISTINCT 'state' AS facet, state AS value FROM d WHERE state IS NOT NULL
      UNION ALL SELECT DISTINCT 'district', district FROM d WHERE district IS NOT NULL
      UNION ALL SELECT DISTINCT 'bank', bank FROM d WHERE bank IS NOT NULL)"""

DEPENDENT_FACETS_SQL = _WITH + """
SELECT state, CAST(row_number() OVER (PARTITION BY state ORDER BY district) AS INTEGER) AS position, district
FROM (SELECT DISTINCT state, district FROM d WHERE state IS NOT NULL AND district IS NOT NULL)"""

TERM_DICTIONARY_SQL = _WITH + f"""
SELECT role, term, arg_min(value, row_id) AS canonical, min(row_id) AS first_row
FROM (SELECT 'district' AS role, district AS value, row_id FROM d WHERE district IS NOT NULL
      UNION ALL SELECT 'state', state, row_id FROM d WHERE state IS NOT NULL) v,
     LATERAL (SELECT trim(lower(value), {_WS}) AS term)
WHERE term <> ''
GROUP BY role, term"""

FACET_HIT_COUNTS_SQL = _WITH + """
, v AS (SELECT 'state' AS facet, state AS value FROM d WHERE state IS NOT NULL
        UNION ALL SELECT 'district', district FROM d WHERE district IS NOT NULL
        UNION ALL SELECT 'bank', bank FROM d WHERE bank IS NOT NULL),
  exact AS (SELECT facet, value, count(*) AS n_listed FROM v GROUP BY facet, value),
  ci AS (SELECT facet, lower(value) AS k, count(*) AS n_ci FROM v GROUP BY facet, lower(value))
SELECT e.facet, e.value, e.n_listed,
       CASE WHEN e.value = '' OR (e.facet = 'state' AND e.value = 'All States')
                 OR (e.facet = 'district' AND e.value = 'All Districts')
                 OR (e.facet = 'bank' AND e.value = 'All Banks')
            THEN (SELECT count(*) FROM d) ELSE ci.n_ci END AS n_search
FROM exact e JOIN ci ON e.facet = ci.facet AND lower(e.value) = ci.k"""

SPELLING_VARIANTS_SQL = _WITH + """
SELECT role, term, list_sort(list(DISTINCT value)) AS spellings, arg_min(value, row_id) AS canonical,
       count(*) AS n_outlets
FROM (SELECT 'state' AS role, state AS value, lower(state) AS term, row_id FROM d WHERE state IS NOT NULL
      UNION ALL SELECT 'district', district, lower(district), row_id FROM d WHERE district IS NOT NULL
      UNION ALL SELECT 'bank', bank, lower(bank), row_id FROM d WHERE bank IS NOT NULL)
GROUP BY role, term HAVING count(DISTINCT value) >= 2"""

SHARED_DISTRICT_NAMES_SQL = _WITH + """
SELECT district, count(DISTINCT state) AS n_states,
       list_sort(list(DISTINCT state) FILTER (WHERE state IS NOT NULL)) AS states, count(*) AS n_outlets
FROM d WHERE district IS NOT NULL GROUP BY district HAVING count(DISTINCT state) >= 2"""

ANALYTICS_DASHBOARD_SQL = _WITH + """
, st AS (SELECT state AS item, count(*) AS n FROM d WHERE state IS NOT NULL GROUP BY state),
  bk AS (SELECT bank AS item, count(*) AS n FROM d WHERE bank IS NOT NULL GROUP BY bank)
SELECT 'total' AS panel, CAST(NULL AS VARCHAR) AS item, count(*) AS n, CAST(NULL AS DOUBLE) AS share,
       CAST(NULL AS INTEGER) AS rank, CAST(NULL AS VARCHAR) AS label FROM d
UNION ALL SELECT 'distinct', 'state', count(DISTINCT state), NULL, NULL, NULL FROM d
UNION ALL SELECT 'distinct', 'district', count(DISTINCT district), NULL, NULL, NULL FROM d
UNION ALL SELECT 'distinct', 'bank', count(DISTINCT bank), NULL, NULL, NULL FROM d
UNION ALL SELECT 'top_state', item, n, NULL, rank,
       CASE WHEN rank <= 5 THEN item || ': ' || CAST(n AS VARCHAR) || ' outlets' END
  FROM (SELECT item, n, CAST(row_number() OVER (ORDER BY n DESC, item) AS INTEGER) AS rank FROM st)
  WHERE rank <= 10
UNION ALL SELECT 'bank', item, n, n / sum(n) OVER (), CAST(row_number() OVER (ORDER BY n DESC, item) AS INTEGER),
       NULL FROM bk"""

# Questions, one per id, without null or empty text.
_QUESTIONS = """WITH q AS (
  SELECT * FROM chat_questions WHERE text IS NOT NULL AND text <> ''
  QUALIFY row_number() OVER (PARTITION BY question_id ORDER BY asked_at) = 1)
"""
_LOOKUP = "(" + " OR ".join(f"contains(lower(text), '{k}')" for k in LOOKUP_KEYWORDS) + ")"

KEYWORD_INTENT_SQL = _QUESTIONS + f"SELECT question_id, {_LOOKUP} AS is_lookup FROM q"

GENERAL_QUESTION_HANDOFF_SQL = _QUESTIONS + f"""
SELECT question_id, session_id, asked_at, text FROM q WHERE NOT {_LOOKUP}"""

# Export lines with the final carriage return removed, start flags and record numbers.
_LINES = f"""WITH l AS (
  SELECT file, line_no,
         CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS text
  FROM (SELECT DISTINCT file, line_no, line FROM outlet_lines)),
t AS (
  SELECT *, regexp_matches(trim(text, {_WS}), '^"[0-9]') AS is_start FROM l),
n AS (
  SELECT *, sum(CAST(is_start AS BIGINT)) OVER (PARTITION BY file ORDER BY line_no
                                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS record_no
  FROM t)
"""

LINE_RECORD_NUMBERS_SQL = _LINES + "SELECT file, line_no, is_start, record_no FROM n"

REPAIRED_RECORDS_SQL = _LINES + f"""
, f AS (SELECT *, min(line_no) OVER (PARTITION BY file, record_no) AS first_line_no FROM n)
SELECT file, record_no, min(line_no) AS first_line_no, CAST(count(*) AS INTEGER) AS n_lines,
       string_agg(CASE WHEN line_no = first_line_no THEN text ELSE ltrim(text, {_WS}) END, ' ' ORDER BY line_no)
         AS record
FROM f GROUP BY file, record_no"""

RECORDS_PER_FILE_SQL = _LINES + """
, r AS (SELECT file, record_no, count(*) AS n_lines FROM n GROUP BY file, record_no)
SELECT file, sum(n_lines) AS n_lines, count(*) FILTER (WHERE record_no >= 1) AS n_records,
       count(*) FILTER (WHERE record_no >= 1 AND n_lines >= 2) AS n_broken,
       coalesce(sum(n_lines) FILTER (WHERE record_no = 0), 0) AS preamble_lines,
       CAST(max(n_lines) FILTER (WHERE record_no >= 1) AS INTEGER) AS max_record_lines
FROM r GROUP BY file"""
