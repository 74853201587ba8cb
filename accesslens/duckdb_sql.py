"""Independent DuckDB statements stating what each exact job returns.

They run over views named after the tables (``access_lines``, ``log_files``,
``servers``, ``visitor_labels``) and share no code with the Spark jobs: the
grammar is written again for RE2 (no look-ahead, so stamp and bytes are
checked in separate steps) and dates use DuckDB's own calendar.  Tests run
both and compare the rows.  Approximate and learnt jobs have no statement.
"""

from __future__ import annotations

# Whitespace as Java's regex engine defines it: space, tab, LF, VT, FF, CR.
_WS = r"[\t\n\x0B\f\r ]"
_NWS = r"[^\t\n\x0B\f\r ]"
_LINE = (
    rf"(?s)^({_NWS}+) ({_NWS}+) ({_NWS}+) \[([\w:/]+){_WS}([+\-][0-9]{{4}})\] "
    rf'"(GET|HEAD|POST){_WS}(.+?){_WS}?(?:HTTP/[01|]\.[0-2])?" ([0-9]{{3}}) ({_NWS}+)(.*)'
)
_STAMP = r"^([0-9]+)/([A-Za-z]+)/([0-9]+):([0-9]+):([0-9]+):([0-9]+)"
_MONTHS = (
    "['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec',"
    "'january','february','march','april','may','june','july','august','september','october','november','december']"
)

# Every access line with its fields, helper columns and reject reason.
PARSED_LINES_SQL = f"""
WITH m AS (
  SELECT file_id, line_no, value,
         regexp_matches(value, '{_LINE}') AS ok,
         regexp_extract(value, '{_LINE}',
           ['visitor','ident','usr','stamp','off','method','url','status','bytes','tail']) AS g
  FROM access_lines
), s AS (
  SELECT *, regexp_extract(g.stamp, '{_STAMP}', ['dd','mon','yy','hh','mi','ss']) AS t FROM m
), n AS (
  SELECT *,
    CASE WHEN ok AND TRY_CAST(t.dd AS INTEGER) IS NOT NULL AND TRY_CAST(t.yy AS INTEGER) <= 9999
          AND TRY_CAST(t.hh AS INTEGER) IS NOT NULL AND TRY_CAST(t.mi AS INTEGER) IS NOT NULL AND TRY_CAST(t.ss AS INTEGER) IS NOT NULL
         THEN list_position({_MONTHS}, lower(t.mon)) END AS mpos,
    CASE WHEN NOT ok THEN NULL WHEN g.bytes = '-' THEN 0::BIGINT
         WHEN regexp_full_match(g.bytes, '[+-]?[0-9]+') THEN TRY_CAST(g.bytes AS BIGINT) END AS b
  FROM s
), d AS (
  SELECT *,
    CASE WHEN mpos IS NOT NULL THEN
      TRY_CAST(t.hh AS BIGINT) * 3600 + TRY_CAST(t.mi AS BIGINT) * 60 + TRY_CAST(t.ss AS BIGINT) END AS secs
  FROM n
), e AS (
  SELECT *,
    CASE WHEN mpos IS NOT NULL THEN
      make_date(TRY_CAST(t.yy AS INTEGER), (mpos - 1) % 12 + 1, 1)
        + CAST(TRY_CAST(t.dd AS BIGINT) - 1 + floor(secs / 86400) AS INTEGER) END AS dt
  FROM d
), f AS (
  SELECT * REPLACE (CASE WHEN dt <= DATE '9999-12-31' THEN dt END AS dt),
    ok AND dt <= DATE '9999-12-31' AND b IS NOT NULL AS valid FROM e
)
SELECT file_id, line_no,
  CASE WHEN valid THEN g.visitor END AS visitor,
  CASE WHEN valid THEN g.ident END AS client_identity,
  CASE WHEN valid THEN g.usr END AS remote_user,
  CASE WHEN valid THEN g.stamp END AS date_time_str,
  CASE WHEN valid THEN lpad(CAST(year(dt) AS VARCHAR), 4, '0') || lpad(CAST(month(dt) AS VARCHAR), 2, '0')
                        || lpad(CAST(day(dt) AS VARCHAR), 2, '0') END AS day,
  CASE WHEN valid THEN g.method END AS method,
  CASE WHEN valid THEN g.url END AS url,
  CASE WHEN valid THEN TRY_CAST(g.status AS INTEGER) END AS status_code,
  CASE WHEN valid THEN b END AS bytes_sent,
  value,
  CASE WHEN NOT ok THEN 'no_match' WHEN dt IS NULL THEN 'bad_timestamp' WHEN b IS NULL THEN 'bad_bytes' END
    AS reject_reason,
  ok AS matched,
  CASE WHEN ok THEN g.stamp END AS stamp_text,
  CASE WHEN ok AND dt IS NOT NULL THEN lpad(CAST(year(dt) AS VARCHAR), 4, '0') || lpad(CAST(month(dt) AS VARCHAR), 2, '0')
                        || lpad(CAST(day(dt) AS VARCHAR), 2, '0') END AS stamp_day,
  CASE WHEN ok THEN TRY_CAST(g.status AS INTEGER) END AS any_status,
  b AS any_bytes,
  dt AS day_date,
  CAST(((secs % 86400) + 86400) % 86400 // 3600 AS INTEGER) AS hour,
  CASE WHEN valid THEN
    make_timestamp(CAST(epoch(dt::TIMESTAMP) AS BIGINT) * 1000000
      + (((secs % 86400) + 86400) % 86400) * 1000000
      - (CASE WHEN substr(g.off, 1, 1) = '-' THEN -1 ELSE 1 END)
        * (TRY_CAST(substr(g.off, 2, 2) AS BIGINT) * 3600 + TRY_CAST(substr(g.off, 4, 2) AS BIGINT) * 60) * 1000000)
  END AS instant_utc,
  CASE WHEN valid THEN g.tail END AS tail
FROM f
"""


def _with_parsed(body: str) -> str:
    return (
        f"WITH parsed AS ({PARSED_LINES_SQL}),\n"
        "valid AS (SELECT * FROM parsed WHERE reject_reason IS NULL)\n" + body
    )


_RECORD_COLUMNS = (
    "file_id, line_no, visitor, client_identity, remote_user, date_time_str, day, method, url, status_code, bytes_sent"
)

PARSE_ACCESS_LOG_SQL = _with_parsed(f"SELECT {_RECORD_COLUMNS}, value, reject_reason FROM parsed")
VALID_RECORDS_SQL = _with_parsed(f"SELECT {_RECORD_COLUMNS} FROM valid")
REJECTED_LINES_SQL = _with_parsed("SELECT file_id, line_no, value, reject_reason FROM parsed WHERE reject_reason IS NOT NULL")
REQUEST_PARTS_SQL = _with_parsed("SELECT file_id, line_no, method, url FROM valid")
LOG_DAY_SQL = _with_parsed(
    "SELECT file_id, line_no, stamp_text AS date_time_str, stamp_day AS day FROM parsed WHERE matched"
)
STATUS_AND_BYTES_SQL = _with_parsed(
    "SELECT file_id, line_no, any_status AS status_code, any_bytes AS bytes_sent, any_bytes IS NOT NULL AS bytes_ok "
    "FROM parsed WHERE matched"
)
COUNT_BY_DAY_SQL = _with_parsed("SELECT day, url, count(*) AS count FROM valid GROUP BY day, url")


def _rank(key: str) -> str:
    return (
        f"SELECT day, {key}, count, CAST(rank() OVER (PARTITION BY day ORDER BY count DESC) AS INTEGER) AS daily_rank "
        f"FROM (SELECT day, {key}, count(*) AS count FROM valid GROUP BY day, {key})"
    )


RANK_URLS_BY_DAY_SQL = _with_parsed(_rank("url"))
RANK_VISITORS_BY_DAY_SQL = _with_parsed(_rank("visitor"))

_PAIRED = (
    "SELECT coalesce(u.day, v.day) AS day, coalesce(u.daily_rank, v.daily_rank) AS daily_rank, "
    "u.url, u.count AS url_count, v.visitor, v.count AS visitor_count "
    f"FROM ({_rank('url')}) u FULL OUTER JOIN ({_rank('visitor')}) v "
    "ON u.day = v.day AND u.daily_rank = v.daily_rank"
)
JOIN_RANKINGS_SQL = _with_parsed(_PAIRED)


def top_n_report_sql(n: int = 10) -> str:
    """The paired rankings cut to rank <= n, ordered by day and rank."""
    return _with_parsed(f"SELECT * FROM ({_PAIRED}) WHERE daily_rank <= {int(n)} ORDER BY day, daily_rank")


TOP_N_PER_DAY_SQL = top_n_report_sql(10)
DAILY_TOP_N_REPORT_SQL = top_n_report_sql(10)


def _top(inner: str, group: str, value: str, rank_col: str, cols: str, n: int = 10) -> str:
    order = f"PARTITION BY {group} ORDER BY {value} DESC" if group else f"ORDER BY {value} DESC"
    return _with_parsed(
        f"SELECT {cols} FROM (SELECT *, CAST(rank() OVER ({order}) AS INTEGER) AS {rank_col} FROM ({inner})) "
        f"WHERE {rank_col} <= {n}"
    )


TOP_URLS_PER_DAY_SQL = _top(
    "SELECT day, url, count(*) AS count FROM valid GROUP BY day, url", "day", "count", "daily_rank",
    "day, url, count, daily_rank",
)
TOP_VISITORS_PER_DAY_SQL = _top(
    "SELECT day, visitor, count(*) AS count FROM valid GROUP BY day, visitor", "day", "count", "daily_rank",
    "day, visitor, count, daily_rank",
)
TOP_URLS_WHOLE_LOG_SQL = _top(
    "SELECT url, count(*) AS count FROM valid GROUP BY url", "", "count", "overall_rank", "url, count, overall_rank"
)
TOP_VISITORS_WHOLE_LOG_SQL = _top(
    "SELECT visitor, count(*) AS count FROM valid GROUP BY visitor", "", "count", "overall_rank",
    "visitor, count, overall_rank",
)
TOP_NOT_FOUND_URLS_PER_DAY_SQL = _top(
    "SELECT day, url, count(*) AS not_found_count FROM valid WHERE status_code = 404 GROUP BY day, url",
    "day", "not_found_count", "daily_rank", "day, url, not_found_count, daily_rank",
)
TOP_URLS_PER_DAY_BY_SERVER_SQL = _top(
    "SELECT f.server_id, v.day, v.url, count(*) AS count FROM valid v JOIN log_files f ON v.file_id = f.file_id "
    "GROUP BY f.server_id, v.day, v.url",
    "server_id, day", "count", "daily_rank", "server_id, day, url, count, daily_rank",
)
TOP_PATHS_PER_DAY_SQL = _top(
    "SELECT day, split_part(url, '?', 1) AS path, count(*) AS count FROM valid GROUP BY 1, 2",
    "day", "count", "daily_rank", "day, path, count, daily_rank",
)
TOP_URLS_BY_BYTES_PER_DAY_SQL = _top(
    "SELECT day, url, CAST(sum(bytes_sent) AS BIGINT) AS bytes FROM valid GROUP BY day, url",
    "day", "bytes", "bytes_rank", "day, url, bytes, bytes_rank",
)
HOURLY_TOP_URLS_SQL = _top(
    "SELECT day, hour, url, count(*) AS count FROM valid GROUP BY day, hour, url",
    "day, hour", "count", "hourly_rank", "day, hour, url, count, hourly_rank",
)
DAILY_REQUEST_TOTALS_SQL = _with_parsed(
    "SELECT day, count(*) AS requests, count(DISTINCT visitor) AS visitors, count(DISTINCT url) AS urls, "
    "CAST(sum(bytes_sent) AS BIGINT) AS bytes FROM valid GROUP BY day"
)
STATUS_COUNTS_BY_DAY_SQL = _with_parsed(
    "SELECT day, status_code, count(*) AS count FROM valid GROUP BY day, status_code"
)
VISITOR_ACTIVITY_SPAN_SQL = _with_parsed(
    "SELECT visitor, min(day) AS first_day, max(day) AS last_day, count(DISTINCT day) AS active_days, "
    "count(*) AS requests FROM valid GROUP BY visitor"
)
RANK_CHANGES_DAY_OVER_DAY_SQL = _with_parsed(
    """
, r AS (SELECT day_date, url, CAST(rank() OVER (PARTITION BY day_date ORDER BY count DESC) AS INTEGER) AS rk
        FROM (SELECT day_date, url, count(*) AS count FROM valid GROUP BY day_date, url))
SELECT strftime(t.day_date, '%Y%m%d') AS day, t.url, t.rk AS daily_rank, p.rk AS prev_rank, p.rk - t.rk AS rank_change
FROM r t LEFT JOIN r p ON p.url = t.url AND p.day_date = t.day_date - 1
WHERE t.rk <= 10
"""
)
NOT_FOUND_SPIKES_SQL = _with_parsed(
    """
SELECT strftime(c.day_date, '%Y%m%d') AS day, c.url, c.n AS not_found_count,
       coalesce((SELECT sum(p.n) FROM (SELECT day_date, url, count(*) AS n FROM valid WHERE status_code = 404
                 GROUP BY day_date, url) p
                 WHERE p.url = c.url AND p.day_date BETWEEN c.day_date - 7 AND c.day_date - 1), 0) / 7.0 AS baseline
FROM (SELECT day_date, url, count(*) AS n FROM valid WHERE status_code = 404 GROUP BY day_date, url) c
WHERE c.n >= 20 AND c.n >= 3 * coalesce((SELECT sum(p.n) FROM (SELECT day_date, url, count(*) AS n FROM valid
                 WHERE status_code = 404 GROUP BY day_date, url) p
                 WHERE p.url = c.url AND p.day_date BETWEEN c.day_date - 7 AND c.day_date - 1), 0) / 7.0
"""
)
VISITOR_SESSIONS_SQL = _with_parsed(
    """
, i AS (SELECT visitor, instant_utc, count(*) AS n FROM valid GROUP BY visitor, instant_utc)
, g AS (SELECT visitor, instant_utc, n,
          CASE WHEN lag(instant_utc) OVER (PARTITION BY visitor ORDER BY instant_utc) IS NULL
                 OR instant_utc - lag(instant_utc) OVER (PARTITION BY visitor ORDER BY instant_utc) > INTERVAL 30 MINUTE
               THEN 1 ELSE 0 END AS head
        FROM i)
, s AS (SELECT visitor, instant_utc, n, sum(head) OVER (PARTITION BY visitor ORDER BY instant_utc
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT visitor, min(instant_utc) AS session_start, max(instant_utc) AS session_end, CAST(sum(n) AS BIGINT) AS requests
FROM s GROUP BY visitor, sid
"""
)
REPEATED_LINES_SQL = (
    "SELECT file_id, line_no, count(*) AS copies FROM access_lines GROUP BY file_id, line_no HAVING count(*) > 1"
)
DUPLICATE_DELIVERIES_SQL = (
    "SELECT path, count(*) AS deliveries, min(received_at) AS first_received_at, max(received_at) AS last_received_at, "
    "list_sort(list(file_id)) AS file_ids FROM log_files GROUP BY path HAVING count(*) > 1"
)
MANIFEST_LINE_COUNT_CHECK_SQL = """
SELECT f.file_id, f.path, f.n_lines AS declared_lines, coalesce(d.n, 0) AS delivered_lines,
       CASE WHEN f.n_lines IS NULL THEN 'undeclared' WHEN coalesce(d.n, 0) < f.n_lines THEN 'short' ELSE 'long' END AS issue
FROM log_files f LEFT JOIN (SELECT file_id, count(DISTINCT line_no) AS n FROM access_lines GROUP BY file_id) d
  ON f.file_id = d.file_id
WHERE f.n_lines IS NULL OR f.n_lines <> coalesce(d.n, 0)
"""
INGEST_AUDIT_BY_FILE_SQL = _with_parsed(
    """
SELECT f.file_id, f.server_id, f.path, f.n_lines AS declared_lines,
       coalesce(a.rows, 0) AS rows, coalesce(a.distinct_lines, 0) AS distinct_lines,
       coalesce(a.valid, 0) AS valid, coalesce(a.rows, 0) - coalesce(a.valid, 0) AS rejected,
       a.first_day, a.last_day
FROM log_files f LEFT JOIN (
  SELECT file_id, count(*) AS rows, count(DISTINCT line_no) AS distinct_lines,
         count(*) FILTER (WHERE reject_reason IS NULL) AS valid,
         min(day) FILTER (WHERE reject_reason IS NULL) AS first_day,
         max(day) FILTER (WHERE reject_reason IS NULL) AS last_day
  FROM parsed GROUP BY file_id) a ON f.file_id = a.file_id
"""
)
REJECT_RATE_BY_FILE_SQL = _with_parsed(
    "SELECT file_id, count(*) AS lines, count(reject_reason) AS rejected, "
    "count(reject_reason) / count(*) AS reject_share FROM parsed GROUP BY file_id"
)
REJECT_SUMMARY_SQL = _with_parsed(
    "SELECT f.server_id, p.reject_reason, count(*) AS lines FROM parsed p LEFT JOIN log_files f ON p.file_id = f.file_id "
    "WHERE p.reject_reason IS NOT NULL GROUP BY f.server_id, p.reject_reason"
)
_FILE_LOCAL = (
    "SELECT f.*, s.utc_offset, s.active, "
    "(CASE WHEN substr(s.utc_offset, 1, 1) = '-' THEN -1 ELSE 1 END) "
    "* (TRY_CAST(substr(s.utc_offset, 2, 2) AS INTEGER) * 60 + TRY_CAST(substr(s.utc_offset, 4, 2) AS INTEGER)) AS off_min, "
    "CAST(timezone('UTC', f.period_start) AS TIMESTAMP) AS start_utc "
    "FROM log_files f JOIN servers s ON f.server_id = s.server_id"
)
LATE_LINES_SQL = _with_parsed(
    f"""
, fl AS (SELECT file_id, server_id, strftime(start_utc + to_minutes(off_min), '%Y%m%d') AS file_day FROM ({_FILE_LOCAL}))
SELECT fl.file_id, fl.server_id, fl.file_day, v.day, count(*) AS lines
FROM valid v JOIN fl ON v.file_id = fl.file_id
WHERE v.day < fl.file_day
GROUP BY fl.file_id, fl.server_id, fl.file_day, v.day
"""
)
MISSING_HOURS_BY_SERVER_SQL = f"""
WITH fl AS (SELECT server_id, date_trunc('hour', start_utc + to_minutes(off_min)) AS h FROM ({_FILE_LOCAL})),
span AS (SELECT min(h) AS lo, max(h) AS hi FROM fl),
hours AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS h FROM span)
SELECT s.server_id, hours.h AS local_hour
FROM servers s, hours
WHERE s.active AND NOT EXISTS (SELECT 1 FROM fl WHERE fl.server_id = s.server_id AND fl.h = hours.h)
"""
CURRENT_VISITOR_LABELS_SQL = """
SELECT visitor, bool_or(is_crawler) FILTER (WHERE labeled_at = latest) AS is_crawler, max(labeled_at) AS labeled_at,
       count(*) AS labels
FROM (SELECT *, max(labeled_at) OVER (PARTITION BY visitor) AS latest FROM visitor_labels)
GROUP BY visitor
"""
INGEST_ACCESS_LOG_SQL = _with_parsed(
    f"SELECT v.file_id, v.line_no, v.visitor, v.client_identity, v.remote_user, v.date_time_str, v.day, v.method, "
    f"v.url, v.status_code, v.bytes_sent, f.server_id FROM valid v JOIN log_files f ON v.file_id = f.file_id"
)
_LATEST_DELIVERY = (
    "SELECT file_id, path FROM (SELECT file_id, path, row_number() OVER (PARTITION BY path "
    "ORDER BY received_at DESC, file_id DESC) AS r FROM log_files) WHERE r = 1"
)
MERGE_REDELIVERED_FILES_SQL = _with_parsed(
    f"SELECT DISTINCT l.path, p.line_no, p.file_id, p.value, p.reject_reason "
    f"FROM parsed p JOIN ({_LATEST_DELIVERY}) l ON p.file_id = l.file_id"
)


def report_over(rows: str, n: int = 10) -> str:
    """The top-n report over another set of valid rows (a ``valid`` replacement)."""
    body = top_n_report_sql(n).split("valid AS (SELECT * FROM parsed WHERE reject_reason IS NULL)\n", 1)[1]
    return _with_parsed("").replace(
        "valid AS (SELECT * FROM parsed WHERE reject_reason IS NULL)\n",
        f"valid AS ({rows})\n",
    ) + body


DAILY_TOP_N_AFTER_MERGE_SQL = report_over(
    "SELECT DISTINCT ON (l.path, p.line_no) p.* FROM parsed p JOIN "
    f"({_LATEST_DELIVERY}) l ON p.file_id = l.file_id WHERE p.reject_reason IS NULL"
)
DAILY_REPORT_UPSERT_SQL = report_over(
    "SELECT * FROM parsed WHERE reject_reason IS NULL AND file_id IN (SELECT file_id FROM log_files)"
)

# Jobs whose final tables must equal a batch answer.
INCREMENTAL_INGEST_SQL = INGEST_ACCESS_LOG_SQL
STREAMING_INGEST_SQL = _with_parsed(
    "SELECT v.file_id, v.line_no, v.visitor, v.client_identity, v.remote_user, v.date_time_str, v.day, v.method, "
    "v.url, v.status_code, v.bytes_sent, f.server_id FROM valid v JOIN log_files f ON v.file_id = f.file_id"
)
STREAMING_DAILY_TOP_N_SQL = top_n_report_sql(10)
WRITE_REPORT_SQL = top_n_report_sql(10)
TOP_N_SQL_SQL = top_n_report_sql(10)
STREAMING_HOURLY_URL_COUNTS_SQL = _with_parsed(
    "SELECT day, hour, url, count(*) AS count FROM valid GROUP BY day, hour, url"
)
STREAMING_REJECT_MONITOR_SQL = _with_parsed(
    "SELECT file_id, count(*) AS lines, count(reject_reason) AS rejected, "
    "count(reject_reason) / count(*) AS reject_share FROM parsed GROUP BY file_id "
    "HAVING count(reject_reason) / count(*) >= 0.05"
)

TOP_REFERRER_SITES_PER_DAY_SQL = _top(
    "SELECT day, site, count(*) AS requests FROM (SELECT day, lower(regexp_extract(regexp_extract(tail, "
    "'^[\\t\\n\\x0B\\f\\r ]+\"([^\"]*)\"', 1), '^[A-Za-z][A-Za-z0-9+.\\-]*://([^/?#:]*)', 1)) AS site "
    "FROM valid) WHERE site <> '' GROUP BY day, site",
    "day", "requests", "daily_rank", "day, site, requests, daily_rank",
)
ERROR_RATE_BY_SERVER_HOUR_SQL = _with_parsed(
    "SELECT f.server_id, v.day, v.hour, count(*) AS requests, "
    "count(*) FILTER (WHERE v.status_code BETWEEN 500 AND 599) AS errors, "
    "(count(*) FILTER (WHERE v.status_code BETWEEN 500 AND 599)) / count(*) AS error_share "
    "FROM valid v JOIN log_files f ON v.file_id = f.file_id GROUP BY f.server_id, v.day, v.hour"
)
AGENT_FAMILIES_PER_DAY_SQL = _with_parsed(
    r"""
, a AS (SELECT day, visitor, regexp_extract(tail, '^[\t\n\x0B\f\r ]+"[^"]*"[\t\n\x0B\f\r ]+"(.*)"[\t\n\x0B\f\r ]*$', 1) AS agent,
               regexp_matches(tail, '^[\t\n\x0B\f\r ]+"[^"]*"[\t\n\x0B\f\r ]+"(.*)"[\t\n\x0B\f\r ]*$') AS has_agent
        FROM valid)
SELECT day,
  CASE WHEN agent = '' OR agent = '-' THEN 'none'
       WHEN regexp_matches(agent, '(?i)(bot|spider|crawl|slurp|archive|\+https?://)') THEN 'crawler'
       WHEN regexp_matches(agent, '(?i)(^(curl|wget|python|java|go-http|fetchtool|httpie|okhttp)|libwww)') THEN 'tool'
       WHEN regexp_matches(agent, '(?i)^mozilla/') THEN 'browser'
       ELSE 'other' END AS family,
  count(*) AS requests, count(DISTINCT visitor) AS visitors
FROM a WHERE has_agent GROUP BY 1, 2
"""
)
BROKEN_LINKS_SQL = _with_parsed(
    """
, r AS (SELECT regexp_extract(tail, '(?s)^ "(.*?)" "', 1) AS referer, url, status_code, day FROM valid)
SELECT referer, url, count(*) FILTER (WHERE status_code = 404) AS not_found, count(*) AS requests,
       max(day) FILTER (WHERE status_code = 404) AS last_not_found_day
FROM r WHERE referer NOT IN ('', '-') GROUP BY referer, url HAVING count(*) FILTER (WHERE status_code = 404) > 0
"""
)
VISITOR_RETURN_COHORTS_SQL = _with_parsed(
    """
, v AS (SELECT DISTINCT visitor, day,
          make_date(CAST(day[1:4] AS INTEGER), CAST(day[5:6] AS INTEGER), CAST(day[7:8] AS INTEGER)) AS d FROM valid)
, c AS (SELECT visitor, min(day) AS first_day, min(d) AS first_d FROM v GROUP BY visitor)
, n AS (SELECT first_day, count(*) AS size FROM c GROUP BY first_day)
SELECT c.first_day, CAST(v.d - c.first_d AS INTEGER) AS days_later, count(*) AS visitors, count(*) / any_value(n.size) AS share
FROM v JOIN c USING (visitor) JOIN n ON n.first_day = c.first_day GROUP BY c.first_day, v.d - c.first_d
"""
)

ACTIVE_VISITORS_SQL = _with_parsed(
    """
, v AS (SELECT DISTINCT visitor, day,
          make_date(CAST(day[1:4] AS INTEGER), CAST(day[5:6] AS INTEGER), CAST(day[7:8] AS INTEGER)) AS d FROM valid)
, e AS (SELECT DISTINCT day, d FROM v)
SELECT e.day, count(DISTINCT visitor) FILTER (WHERE v.d = e.d) AS visitors_1d,
       count(DISTINCT visitor) FILTER (WHERE v.d > e.d - 7) AS visitors_7d, count(DISTINCT visitor) AS visitors_30d
FROM e JOIN v ON v.d BETWEEN e.d - 29 AND e.d GROUP BY e.day
"""
)

_LATEST_VALID = (
    "SELECT DISTINCT ON (p.file_id, p.line_no) p.*, split_part(p.url, '?', 1) AS page "
    f"FROM parsed p JOIN ({_LATEST_DELIVERY}) l ON p.file_id = l.file_id WHERE p.reject_reason IS NULL"
)
PAGE_MOVES_SQL = _with_parsed(
    f"""
, r AS ({_LATEST_VALID})
, o AS (SELECT visitor, page, instant_utc,
          lag(page) OVER w AS last_page, lag(instant_utc) OVER w AS last_instant, lead(instant_utc) OVER w AS next_instant
        FROM r WINDOW w AS (PARTITION BY visitor ORDER BY instant_utc, file_id, line_no))
, m AS (
  SELECT CASE WHEN instant_utc - last_instant <= INTERVAL 30 MINUTE THEN last_page END AS from_page, page AS to_page FROM o
  UNION ALL
  SELECT page, NULL FROM o WHERE next_instant IS NULL OR next_instant - instant_utc > INTERVAL 30 MINUTE
)
SELECT from_page, to_page, count(*) AS moves FROM m GROUP BY from_page, to_page
"""
)
PEAK_REQUEST_RATE_SQL = _with_parsed(
    f"""
, r AS ({_LATEST_VALID})
, l AS (SELECT visitor, instant_utc AS t, count(*) OVER (PARTITION BY visitor ORDER BY instant_utc
          RANGE BETWEEN CURRENT ROW AND INTERVAL 59 SECOND FOLLOWING) AS load FROM r)
, p AS (SELECT visitor, max(load) AS peak_requests FROM l GROUP BY visitor)
SELECT visitor, peak_requests, min(t) AS peak_start FROM l JOIN p USING (visitor) WHERE load = peak_requests GROUP BY ALL
"""
)
RELATED_PAGES_SQL = _with_parsed(
    """
, v AS (SELECT DISTINCT visitor, split_part(url, '?', 1) AS page FROM valid)
, c AS (SELECT page, count(*) AS n FROM v GROUP BY page)
, s AS (SELECT a.page, b.page AS related_page, count(*) AS shared_visitors
        FROM v a JOIN v b ON a.visitor = b.visitor AND a.page <> b.page GROUP BY ALL)
, j AS (SELECT s.*, s.shared_visitors / (x.n + y.n - s.shared_visitors) AS similarity
        FROM s JOIN c x ON s.page = x.page JOIN c y ON s.related_page = y.page)
SELECT page, related_page, CAST(row_number() OVER (PARTITION BY page ORDER BY similarity DESC, related_page) AS INTEGER) AS position,
       shared_visitors, similarity
FROM j QUALIFY position <= 10
"""
)
