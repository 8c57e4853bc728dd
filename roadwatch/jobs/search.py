"""Search jobs over the event store: word matches, parameter filters, BM25-ranked
answers, and batch answers to a logged request table (``search_requests``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadwatch.operators import search, spelling
from roadwatch.session import use_utc
from roadwatch.sources.store import scan_event_store
from roadwatch.tables import read_table

# Parameters of the single-request jobs.
MATCH_FIELD, MATCH_TEXT = "data.commune", "San Miguel"
FILTER_PARAMS = {"alertType": "Jam", "commune": "ñandú"}
SEARCH_PARAMS = {"commune": "san miguel", "alertType": "POLICE"}
DOCUMENT_PARAMS = {"type": "jam", "streetName": "los peumos"}


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "alert_docs")


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "search_requests")


def match_events_by_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents whose commune shares a word with a search text."""
    return search.match_events(_docs(spark, tables_dir), MATCH_FIELD, MATCH_TEXT).select("doc_id")


def filter_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents matching every given search parameter."""
    return search.filter_events(_docs(spark, tables_dir), **FILTER_PARAMS).select("doc_id")


def search_events(spark: SparkSession, tables_dir: str, **params: str) -> DataFrame:
    """BM25-ranked best 1000 documents for one search request."""
    return search.search_events(_docs(spark, tables_dir), search.DEFAULT_LIMIT, **(params or SEARCH_PARAMS))


def search_documents(spark: SparkSession, tables_dir: str, **params: str) -> DataFrame:
    """The best 1000 documents for a search, with their fields.

    ``params`` are any of type, alertType, streetName and commune."""
    found = search.search_documents(_docs(spark, tables_dir), search.DEFAULT_LIMIT, **(params or DOCUMENT_PARAMS))
    return scan_event_store(found, keep=("doc_id", "rank", "type"))


def answer_search_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """BM25-ranked best 1000 documents for every valid logged search request."""
    return search.search_requests(_docs(spark, tables_dir), _requests(spark, tables_dir), search.DEFAULT_LIMIT)


def search_log_hit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of matching documents for every valid logged search request."""
    return search.hit_counts(_docs(spark, tables_dir), _requests(spark, tables_dir))


def search_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matching documents per alert type for every valid logged search request."""
    return search.type_counts(_docs(spark, tables_dir), _requests(spark, tables_dir))


def relax_missed_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What would each search that found nothing find without one of its parameters?"""
    return search.relaxed_counts(_docs(spark, tables_dir), _requests(spark, tables_dir))


def suggest_search_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which word was probably meant for each searched word that no document has?"""
    return spelling.suggest_words(_docs(spark, tables_dir), _requests(spark, tables_dir))


def invalid_search_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged search requests that name parameters the search does not accept."""
    return search.invalid_requests(_requests(spark, tables_dir))


# Reference SQL (DuckDB dialect) over views ``alert_docs`` and ``search_requests``.

_TOK = "regexp_extract_all(lower({}), '[\\p{{L}}\\p{{N}}_]+(?:[''.][\\p{{L}}\\p{{N}}_]+)*')"
_FIELD_SQL = {"type": "type", "alertType": "data.alertType", "streetName": "data.streetName",
              "commune": "data.commune"}


def _given(p: str) -> str:
    return f"({p} IS NOT NULL AND {p} <> '')"


def _match(field_sql: str, text_sql: str) -> str:
    return f"coalesce(list_has_any({_TOK.format(field_sql)}, {_TOK.format(text_sql)}), false)"


MATCH_EVENTS_BY_FIELD_SQL = f"SELECT doc_id FROM alert_docs WHERE {_match('data.commune', repr(MATCH_TEXT))}"

FILTER_EVENTS_SQL = ("SELECT doc_id FROM alert_docs WHERE "
                     + " AND ".join(_match(_FIELD_SQL[p], repr(v)) for p, v in FILTER_PARAMS.items()))

INVALID_SEARCH_REQUESTS_SQL = """
SELECT request_id, list_sort(list_distinct(other_params)) AS unknown_params
FROM search_requests WHERE len(other_params) > 0"""


def _bm25_sql(requests_sql: str) -> str:
    fd = " UNION ALL ".join(
        f"SELECT doc_id, '{p}' AS field, {_TOK.format(f)} AS toks FROM alert_docs" for p, f in _FIELD_SQL.items())
    rt = " UNION ALL ".join(
        f"SELECT DISTINCT request_id, '{p}' AS field, unnest({_TOK.format(p)}) AS token FROM req WHERE {_given(p)}"
        for p in _FIELD_SQL)
    n_given = " + ".join(f"CAST({_given(p)} AS INTEGER)" for p in _FIELD_SQL)
    return f"""
WITH req AS ({requests_sql}),
fd AS ({fd}),
fs AS (SELECT field, count(*) FILTER (WHERE len(toks) > 0) AS n_docs,
              avg(len(toks)) FILTER (WHERE len(toks) > 0) AS avgdl FROM fd GROUP BY field),
dt AS (SELECT doc_id, field, len(toks) AS dl, token, count(*) AS tf
       FROM (SELECT doc_id, field, toks, unnest(toks) AS token FROM fd) GROUP BY ALL),
dfq AS (SELECT field, token, count(*) AS n FROM dt GROUP BY ALL),
rt AS ({rt}),
ng AS (SELECT request_id, {n_given} AS n_given FROM req),
hits AS (SELECT rt.request_id, dt.doc_id, count(DISTINCT rt.field) AS matched,
                sum(ln(1 + (fs.n_docs - dfq.n + 0.5) / (dfq.n + 0.5)) * dt.tf
                    / (dt.tf + 1.2 * (1 - 0.75 + 0.75 * dt.dl / fs.avgdl))) AS score
         FROM rt JOIN dt USING (field, token) JOIN dfq USING (field, token) JOIN fs USING (field)
         GROUP BY ALL),
scored AS (SELECT hits.request_id, doc_id, round(score, 6) AS score
           FROM hits JOIN ng USING (request_id) WHERE matched = n_given),
ranked AS (SELECT request_id, doc_id,
                  CAST(row_number() OVER (PARTITION BY request_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank,
                  score FROM scored),
lowest AS (SELECT doc_id, CAST(row_number() OVER (ORDER BY doc_id) AS INTEGER) AS rank
           FROM alert_docs ORDER BY doc_id LIMIT 1000)
SELECT request_id, doc_id, rank, score FROM ranked WHERE rank <= 1000
UNION ALL
SELECT request_id, doc_id, rank, 0.0 FROM (SELECT request_id FROM ng WHERE n_given = 0) e, lowest"""


_VALID_REQUESTS = "SELECT * FROM search_requests WHERE len(other_params) = 0"
_ONE_REQUEST = ("SELECT 0 AS request_id, "
                + ", ".join(f"{repr(SEARCH_PARAMS[p]) if p in SEARCH_PARAMS else 'NULL'} AS {p}" for p in _FIELD_SQL))

ANSWER_SEARCH_LOG_SQL = _bm25_sql(_VALID_REQUESTS)
SEARCH_EVENTS_SQL = f"SELECT doc_id, rank, score FROM ({_bm25_sql(_ONE_REQUEST)}) r"


def _all_match_sql() -> str:
    return " AND ".join(f"(NOT {_given('r.' + p)} OR {_match('d.' + f, 'r.' + p)})" for p, f in _FIELD_SQL.items())


def _request_matches_sql() -> str:
    return (f"SELECT r.request_id, d.doc_id, d.data.alertType AS alert_type FROM ({_VALID_REQUESTS}) r, alert_docs d "
            f"WHERE {_all_match_sql()}")


SEARCH_LOG_HIT_COUNTS_SQL = f"""
SELECT r.request_id, count(m.doc_id) AS hits
FROM ({_VALID_REQUESTS}) r LEFT JOIN ({_request_matches_sql()}) m USING (request_id) GROUP BY 1"""

SEARCH_TYPE_COUNTS_SQL = f"SELECT request_id, alert_type, count(*) AS count FROM ({_request_matches_sql()}) m GROUP BY ALL"

RELAX_MISSED_SEARCHES_SQL = f"""
WITH missed AS (SELECT * FROM ({_VALID_REQUESTS}) r SEMI JOIN ({SEARCH_LOG_HIT_COUNTS_SQL}) h
                ON r.request_id = h.request_id AND h.hits = 0),
relaxed AS ({" UNION ALL ".join(
    f"SELECT request_id, '{p}' AS dropped, {', '.join('NULL AS ' + q if q == p else q for q in _FIELD_SQL)} "
    f"FROM missed WHERE {_given(p)}" for p in _FIELD_SQL)})
SELECT r.request_id, r.dropped, count(d.doc_id) AS hits
FROM relaxed r LEFT JOIN alert_docs d ON {_all_match_sql()} GROUP BY ALL"""

SUGGEST_SEARCH_WORDS_SQL = f"""
WITH k AS ({" UNION ALL ".join(
    f"SELECT '{p}' AS parameter, w, count(*) AS n FROM (SELECT unnest(list_distinct({_TOK.format(f)})) AS w FROM alert_docs) GROUP BY w"
    for p, f in _FIELD_SQL.items())}),
r AS ({" UNION ALL ".join(
    f"SELECT '{p}' AS parameter, word, count(*) AS requests FROM (SELECT unnest(list_distinct({_TOK.format(p)})) AS word "
    f"FROM ({_VALID_REQUESTS})) GROUP BY word" for p in _FIELD_SQL)}),
u AS (SELECT * FROM r ANTI JOIN k ON r.parameter = k.parameter AND r.word = k.w),
d AS (SELECT u.parameter, u.word, k.w, k.n, levenshtein(strip_accents(u.word), strip_accents(k.w)) AS distance
  FROM u JOIN k USING (parameter) WHERE NOT regexp_matches(u.word, '[0-9]')),
s AS (SELECT *, row_number() OVER (PARTITION BY parameter, word ORDER BY distance, n DESC, w) AS place FROM d
  WHERE distance <= CASE WHEN length(word) <= 2 THEN 0 WHEN length(word) <= 5 THEN 1 ELSE 2 END)
SELECT u.parameter, u.word, u.requests, s.w AS suggestion
FROM u LEFT JOIN s ON s.parameter = u.parameter AND s.word = u.word AND s.place = 1"""
