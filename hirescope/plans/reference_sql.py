"""Reference SQL (DuckDB dialect) stating what each report returns.

The tests run these over the collected tables, registered as views under
their own names, and compare the answers with the Spark jobs row for row.
They are written independently of the Spark code: plain joins, `unnest`
and `QUALIFY`, with Korean time taken as the fixed +09:00 offset it has had
since 1988.
"""

from __future__ import annotations

from hirescope.functions.location import PROVINCES
from hirescope.functions.text import UNICODE_SPACE_CLASS
from hirescope.schemas import LAKE_COLUMNS, LAKE_INTEGER_COLUMNS

_WS = UNICODE_SPACE_CLASS
_STRIP = f"'^{_WS}+|{_WS}+$'"
_ISO = r"'^([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}:[0-9]{2}:[0-9]{2})(\+0900|\+09:00|Z)$'"
_PROVINCE_CASE = (
    "CASE p[1] "
    + " ".join(f"WHEN '{short}' THEN '{display}'" for short, display in PROVINCES.items())
    + " ELSE p[1] END"
)


def _kst_date(text: str) -> str:
    wall = f"TRY_CAST(regexp_extract({text}, {_ISO}, 1) || ' ' || regexp_extract({text}, {_ISO}, 2) AS TIMESTAMP)"
    shifted = (
        f"CASE WHEN regexp_extract({text}, {_ISO}, 3) = 'Z' THEN {wall} + INTERVAL 9 HOUR ELSE {wall} END"
    )
    return f"CAST({shifted} AS DATE)"


def _int(text: str) -> str:
    return rf"TRY_CAST(regexp_extract({text}, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT)"


def _kst(ts: str) -> str:
    return f"make_timestamp(epoch_us({ts}) + 32400000000)"


# Counted attempts, the processed snapshot of every slot, each day's latest
# slot and the posting-grain mart input.
BASE_CTES = f"""
counted AS (
  SELECT run_ts, shard, max(attempt) AS attempt
  FROM api_responses WHERE page IS NULL AND status = 200 GROUP BY run_ts, shard
),
slot_resp AS (
  SELECT r.response_id, r.run_ts, r.shard, r.attempt, r.page, r.received_at,
         CAST({_kst('r.run_ts')} AS DATE) AS snapshot_date,
         CAST(hour({_kst('r.run_ts')}) AS INTEGER) AS snapshot_hour
  FROM api_responses r JOIN counted c USING (run_ts, shard, attempt)
  WHERE r.status = 200
),
items AS (
  SELECT * FROM feed_items QUALIFY row_number() OVER (PARTITION BY response_id, item_no) = 1
),
lake AS (
  SELECT s.snapshot_date, s.snapshot_hour, s.run_ts, s.shard, i.response_id, i.item_no,
    i.url, i.keyword, i.id, i.posting_date,
    CASE WHEN {_int('i.opening_timestamp')} IS NOT NULL THEN
      strftime(make_timestamp(({_int('i.opening_timestamp')} + 32400) * 1000000), '%Y-%m-%dT%H:%M:%S') || '+09:00'
    END AS opening_date,
    i.expiration_date,
    {_int('i.read_cnt')} AS read_cnt,
    {_int('i.apply_cnt')} AS apply_cnt,
    i.company.detail.name AS company_name,
    i.company.detail.href AS company_url,
    i.position.title AS title,
    i.position.industry.code AS industry_code,
    i.position.industry.name AS industry_name,
    i.position.location.code AS location_code,
    replace(i.position.location.name, '&gt;', '>') AS location_name,
    i.position.job_type.code AS job_type_code,
    i.position.job_type.name AS job_type_name,
    i.position.job_mid_code.code AS job_mid_code,
    i.position.job_mid_code.name AS job_mid_name,
    i.position.job_code.code AS job_code,
    i.position.job_code.name AS job_name,
    i.position.experience_level.code AS experience_level_code,
    {_int('i.position.experience_level.min')} AS experience_level_min,
    {_int('i.position.experience_level.max')} AS experience_level_max,
    i.position.experience_level.name AS experience_level_name,
    i.position.required_education_level.code AS required_education_level_code,
    i.position.required_education_level.name AS required_education_level_name,
    i.salary.code AS salary_code,
    i.salary.name AS salary_name,
    i.close_type.code AS close_type_code,
    i.close_type.name AS close_type_name
  FROM items i JOIN slot_resp s USING (response_id)
  WHERE contains(i.position.job_mid_code.code, '2') AND starts_with(i.position.industry.code, '3')
),
days AS (
  SELECT snapshot_date, max(run_ts) AS run_ts
  FROM (SELECT DISTINCT run_ts, CAST({_kst('run_ts')} AS DATE) AS snapshot_date FROM counted)
  GROUP BY snapshot_date
),
latest_lake AS (
  SELECT l.* FROM lake l JOIN days USING (snapshot_date, run_ts)
),
posting_rows AS (
  SELECT snapshot_date, run_ts, response_id, item_no, url, id,
    {_kst_date('posting_date')} AS posting_date,
    {_kst_date('opening_date')} AS opening_date,
    {_kst_date('expiration_date')} AS expiration_date,
    read_cnt, apply_cnt, company_name, company_url, title, industry_name, job_type_name,
    job_mid_name, experience_level_name, required_education_level_name, salary_name,
    close_type_name, keyword, job_name, location_name
  FROM latest_lake
  WHERE keyword IS NOT NULL AND job_name IS NOT NULL AND location_name IS NOT NULL
),
loc_parts AS (
  SELECT entry, replace(entry, '&gt;', '>') AS decoded,
    list_filter(list_transform(string_split(replace(entry, '&gt;', '>'), '>'),
                               lambda x: regexp_replace(x, {_STRIP}, '', 'g')), lambda x: x <> '') AS p
  FROM (SELECT DISTINCT unnest(string_split_regex(location_name, '\\s*,\\s*')) AS entry
        FROM lake WHERE location_name IS NOT NULL)
),
loc_norm AS (
  SELECT entry,
    CASE WHEN entry = '' THEN NULL
         WHEN len(p) = 0 THEN decoded
         ELSE array_to_string(list_concat([{_PROVINCE_CASE}], p[2:]), ' ') END AS location_name
  FROM loc_parts
),
mart AS (
  SELECT r.url, k.keyword, r.id, r.posting_date, r.opening_date, r.expiration_date,
    r.read_cnt, r.apply_cnt, r.company_name, r.title, r.industry_name, n.location_name,
    r.job_type_name, r.job_mid_name, j.job_name, r.experience_level_name,
    r.required_education_level_name, r.salary_name, r.close_type_name, r.snapshot_date
  FROM posting_rows r,
    unnest(string_split_regex(r.location_name, '\\s*,\\s*')) AS l(entry),
    unnest(string_split_regex(r.keyword, '\\s*,\\s*')) AS k(keyword),
    unnest(string_split_regex(r.job_name, '\\s*,\\s*')) AS j(job_name)
  JOIN loc_norm n ON n.entry = l.entry
)"""


def with_base(body: str) -> str:
    """A complete query: the shared layers followed by the report's own SQL."""
    return f"WITH {BASE_CTES}{body}"


LAKE_SQL = with_base("""
SELECT snapshot_date, snapshot_hour, response_id, item_no, url, keyword, id, posting_date,
  opening_date, expiration_date, read_cnt, apply_cnt, company_name, company_url, title,
  industry_code, industry_name, location_code, location_name, job_type_code, job_type_name,
  job_mid_code, job_mid_name, job_code, job_name, experience_level_code, experience_level_min,
  experience_level_max, experience_level_name, required_education_level_code,
  required_education_level_name, salary_code, salary_name, close_type_code, close_type_name
FROM lake""")

MART_SQL = with_base("\nSELECT * FROM mart")

DAILY_SNAPSHOTS_SQL = with_base("""
SELECT snapshot_date, run_ts, CAST(hour(make_timestamp(epoch_us(run_ts) + 32400000000)) AS INTEGER) AS snapshot_hour
FROM days""")

# Collection runs

SNAPSHOTS_BY_ARRIVAL_SQL = with_base("""
, landed AS (
  SELECT r.run_ts, r.shard, r.attempt, max(r.received_at) AS landed_at
  FROM api_responses r JOIN counted c USING (run_ts, shard, attempt) GROUP BY ALL
), slot AS (
  SELECT run_ts, CAST(make_timestamp(epoch_us(run_ts) + 32400000000) AS DATE) AS snapshot_date,
         max(landed_at) AS landed_at
  FROM landed GROUP BY ALL
)
SELECT snapshot_date, run_ts, landed_at FROM slot
QUALIFY row_number() OVER (PARTITION BY snapshot_date ORDER BY landed_at DESC, run_ts DESC) = 1""")

COLLECTION_RUN_REPORT_SQL = r"""
WITH att AS (
  SELECT run_ts, shard, attempt, count(*) AS requests,
    count(*) FILTER (WHERE status <> 200) AS failed,
    coalesce(bool_or(page IS NULL AND status = 200), false) AS first_ok,
    max(CASE WHEN page IS NULL AND status = 200 AND regexp_full_match(total, '[0-9]+')
             THEN TRY_CAST(total AS BIGINT) END) AS reported_total
  FROM api_responses GROUP BY ALL
), counted AS (
  SELECT run_ts, shard, max(attempt) AS attempt FROM att WHERE first_ok GROUP BY ALL
), delivered AS (
  SELECT r.run_ts, r.shard, r.attempt, count(*) AS items, count(DISTINCT i.id) AS distinct_ids
  FROM (SELECT DISTINCT response_id, item_no, id FROM feed_items) i
  JOIN api_responses r USING (response_id) WHERE r.status = 200 GROUP BY ALL
)
SELECT a.run_ts, a.shard, a.attempt, a.requests, a.failed, a.first_ok, a.reported_total,
  CAST(ceil(a.reported_total / 110.0) AS BIGINT) AS planned_pages,
  coalesce(d.items, 0) AS items, coalesce(d.distinct_ids, 0) AS distinct_ids,
  coalesce(a.attempt = c.attempt, false) AS counted
FROM att a LEFT JOIN delivered d USING (run_ts, shard, attempt)
LEFT JOIN counted c ON c.run_ts = a.run_ts AND c.shard = a.shard"""

FAILED_PAGES_SQL = r"""
WITH att AS (
  SELECT run_ts, shard, attempt, max(TRY_CAST(total AS BIGINT)) AS total
  FROM api_responses
  WHERE page IS NULL AND status = 200 AND regexp_full_match(total, '[0-9]+') GROUP BY ALL
), planned AS (
  SELECT run_ts, shard, attempt, CAST(unnest(range(1, CAST(ceil(total / 110.0) AS BIGINT) + 1)) AS INTEGER) AS page
  FROM att WHERE total > 0
)
SELECT p.run_ts, p.shard, p.attempt, p.page FROM planned p
WHERE NOT EXISTS (
  SELECT 1 FROM api_responses r
  WHERE r.run_ts = p.run_ts AND r.shard = p.shard AND r.attempt = p.attempt
    AND r.page = p.page AND r.status = 200)"""

LATE_RESPONSES_SQL = """
SELECT response_id, run_ts, shard, attempt, page, status,
  CAST(floor((epoch_us(received_at) - epoch_us(requested_at)) / 1000000) AS BIGINT) AS lag_seconds
FROM api_responses WHERE epoch_us(received_at) - epoch_us(requested_at) > 7200000000"""

DUPLICATE_DELIVERIES_SQL = with_base("""
SELECT s.run_ts, s.shard, i.id, count(*) AS copies,
  count(DISTINCT coalesce(CAST(s.page AS VARCHAR), 'first')) AS pages
FROM items i JOIN slot_resp s USING (response_id)
WHERE i.id IS NOT NULL GROUP BY ALL HAVING count(*) >= 2""")

# Dashboard reports, one answer per mart day


def _top_per_day(value: str, agg: str, order: str, k: int = 10, where: str = "") -> str:
    return with_base(f"""
, per AS (
  SELECT snapshot_date, id, {agg}({value}) AS {value}, min(title) AS title, min(company_name) AS company_name
  FROM mart WHERE id IS NOT NULL GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY snapshot_date ORDER BY {order}, id) AS rank
  FROM per {where}
)
SELECT snapshot_date, CAST(rank AS INTEGER) AS rank, id, {value}, title, company_name
FROM ranked WHERE rank <= {k}""")


TOP_VIEWED_SQL = _top_per_day("read_cnt", "max", "read_cnt DESC NULLS LAST")
TOP_APPLIED_SQL = _top_per_day("apply_cnt", "max", "apply_cnt DESC NULLS LAST")
NEWEST_POSTINGS_SQL = _top_per_day("posting_date", "max", "posting_date DESC NULLS LAST")
CLOSING_SOON_SQL = _top_per_day(
    "expiration_date",
    "min",
    "expiration_date",
    where="WHERE expiration_date BETWEEN snapshot_date AND snapshot_date + INTERVAL 3 DAY",
)

POSTINGS_BY_REGION_SQL = with_base("""
SELECT snapshot_date, split_part(location_name, ' ', 1) AS region, count(DISTINCT id) AS postings
FROM mart GROUP BY ALL""")

POSTINGS_BY_EDUCATION_SQL = with_base("""
SELECT snapshot_date, required_education_level_name, count(DISTINCT id) AS postings
FROM mart GROUP BY ALL""")

POSTINGS_BY_EXPERIENCE_SQL = with_base("""
SELECT snapshot_date, experience_level_name, count(DISTINCT id) AS postings
FROM mart GROUP BY ALL""")

POSTINGS_BY_KEYWORD_SQL = with_base("""
SELECT snapshot_date, keyword, count(DISTINCT id) AS postings
FROM mart WHERE keyword <> '' GROUP BY ALL""")

POSTINGS_BY_JOB_SQL = with_base("""
SELECT snapshot_date, job_name, count(DISTINCT id) AS postings FROM mart GROUP BY ALL""")

INDUSTRY_TREND_DAILY_SQL = with_base("""
SELECT snapshot_date, industry_name, posting_date, count(DISTINCT id) AS postings
FROM mart GROUP BY ALL""")

INDUSTRY_TREND_WEEKLY_SQL = with_base("""
SELECT snapshot_date, industry_name, CAST(date_trunc('week', posting_date) AS DATE) AS week,
  count(DISTINCT id) AS postings
FROM mart GROUP BY ALL""")

BENEFITS_BY_JOB_SQL = with_base("""
SELECT snapshot_date, job_name, keyword, count(DISTINCT id) AS postings
FROM mart WHERE keyword IN (SELECT keyword FROM benefit_terms) GROUP BY ALL""")

APPLY_RATE_BY_JOB_SQL = with_base("""
, per AS (
  SELECT snapshot_date, id, max(read_cnt) AS read_cnt, max(apply_cnt) AS apply_cnt
  FROM mart WHERE id IS NOT NULL GROUP BY ALL
), jobs AS (SELECT DISTINCT snapshot_date, id, job_name FROM mart WHERE id IS NOT NULL)
SELECT j.snapshot_date, j.job_name, count(*) AS postings,
  coalesce(sum(p.read_cnt), 0) AS reads, coalesce(sum(p.apply_cnt), 0) AS applies,
  CASE WHEN coalesce(sum(p.read_cnt), 0) <> 0
       THEN coalesce(sum(p.apply_cnt), 0) / coalesce(sum(p.read_cnt), 0) END AS apply_rate
FROM jobs j JOIN per p USING (snapshot_date, id) GROUP BY ALL""")

COMPANY_POSTING_COUNTS_SQL = with_base("""
, c AS (
  SELECT snapshot_date, company_name, count(DISTINCT id) AS postings
  FROM mart WHERE id IS NOT NULL AND company_name IS NOT NULL GROUP BY ALL
)
SELECT snapshot_date, company_name, postings,
  CAST(rank() OVER (PARTITION BY snapshot_date ORDER BY postings DESC) AS INTEGER) AS rank
FROM c""")

DAILY_SUMMARY_SQL = with_base("""
, per AS (
  SELECT snapshot_date, count(DISTINCT id) AS postings, count(DISTINCT company_name) AS companies,
         count(*) AS mart_rows
  FROM mart GROUP BY ALL
)
SELECT d.snapshot_date, coalesce(p.postings, 0) AS postings, coalesce(p.companies, 0) AS companies,
  coalesce(p.mart_rows, 0) AS mart_rows
FROM days d LEFT JOIN per p USING (snapshot_date)""")

# Reports on the newest mart day

_LATEST = """
, latest AS (SELECT * FROM mart WHERE snapshot_date = (SELECT max(snapshot_date) FROM mart))
"""

REGION_JOB_CUBE_SQL = with_base(_LATEST + """
, pairs AS (
  SELECT DISTINCT split_part(location_name, ' ', 1) AS region, job_name, id
  FROM latest WHERE id IS NOT NULL
)
SELECT region, job_name, CAST(grouping(region, job_name) AS INTEGER) AS level, count(DISTINCT id) AS postings
FROM pairs GROUP BY CUBE (region, job_name)""")

EDUCATION_EXPERIENCE_ROLLUP_SQL = with_base(_LATEST + """
SELECT required_education_level_name, experience_level_name,
  CAST(grouping(required_education_level_name) + grouping(experience_level_name) AS INTEGER) AS level,
  count(DISTINCT id) AS postings
FROM latest WHERE id IS NOT NULL
GROUP BY ROLLUP (required_education_level_name, experience_level_name)""")

SALARY_DISTRIBUTION_BY_JOB_SQL = with_base(_LATEST + """
, b AS (SELECT job_name, salary_name, count(DISTINCT id) AS postings FROM latest WHERE id IS NOT NULL GROUP BY ALL),
t AS (SELECT job_name, count(DISTINCT id) AS total FROM latest WHERE id IS NOT NULL GROUP BY ALL)
SELECT b.job_name, b.salary_name, b.postings, b.postings / t.total AS share
FROM b JOIN t USING (job_name)""")

CLOSE_TYPE_BY_INDUSTRY_SQL = with_base(_LATEST + """
SELECT industry_name, close_type_name, count(DISTINCT id) AS postings
FROM latest WHERE id IS NOT NULL GROUP BY ALL""")

POSTING_DURATION_BY_INDUSTRY_SQL = with_base(_LATEST + """
, span AS (
  SELECT id, min(posting_date) AS start_day, max(expiration_date) AS end_day
  FROM latest WHERE id IS NOT NULL GROUP BY id
), ok AS (
  SELECT id, datediff('day', start_day, end_day) AS days FROM span
  WHERE start_day IS NOT NULL AND end_day IS NOT NULL AND year(end_day) < 2099
), ind AS (SELECT DISTINCT id, industry_name FROM latest WHERE id IS NOT NULL)
SELECT industry_name, count(*) AS postings, avg(days) AS avg_days,
  quantile_cont(days, 0.5) AS median_days
FROM ind JOIN ok USING (id) GROUP BY ALL""")

EXPIRY_CALENDAR_SQL = with_base(_LATEST + """
SELECT expiration_date, count(DISTINCT id) AS postings
FROM latest WHERE id IS NOT NULL AND expiration_date >= snapshot_date GROUP BY ALL""")

BENEFIT_COVERAGE_BY_INDUSTRY_SQL = with_base(_LATEST + """
SELECT industry_name, count(DISTINCT id) AS postings,
  count(DISTINCT id) FILTER (WHERE keyword IN (SELECT keyword FROM benefit_terms)) AS with_benefit,
  count(DISTINCT id) FILTER (WHERE keyword IN (SELECT keyword FROM benefit_terms)) / count(DISTINCT id) AS share
FROM latest WHERE id IS NOT NULL GROUP BY ALL""")

KEYWORD_PAIRS_SQL = with_base(_LATEST + """
, kw AS (SELECT DISTINCT id, keyword FROM latest WHERE id IS NOT NULL AND keyword <> '')
SELECT a.keyword AS keyword_a, b.keyword AS keyword_b, count(*) AS postings
FROM kw a JOIN kw b ON a.id = b.id AND a.keyword < b.keyword GROUP BY ALL""")

# Trends across mart days

KEYWORD_DAILY_TREND_SQL = with_base("""
, kc AS (
  SELECT snapshot_date, keyword, count(DISTINCT id) AS postings
  FROM mart WHERE id IS NOT NULL AND keyword <> '' GROUP BY ALL
), seq AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev_date FROM days)
SELECT k.snapshot_date, k.keyword, k.postings, coalesce(p.postings, 0) AS prev_postings,
  k.postings - coalesce(p.postings, 0) AS change
FROM kc k JOIN seq s ON s.snapshot_date = k.snapshot_date
LEFT JOIN kc p ON p.snapshot_date = s.prev_date AND p.keyword = k.keyword""")

RISING_KEYWORDS_SQL = with_base("""
, last_day AS (SELECT max(snapshot_date) AS l FROM mart),
kw AS (
  SELECT keyword,
    count(DISTINCT id) FILTER (WHERE snapshot_date BETWEEN l - INTERVAL 6 DAY AND l) AS recent,
    count(DISTINCT id) FILTER (WHERE snapshot_date BETWEEN l - INTERVAL 13 DAY AND l - INTERVAL 7 DAY) AS earlier
  FROM mart, last_day
  WHERE id IS NOT NULL AND keyword <> '' AND snapshot_date BETWEEN l - INTERVAL 13 DAY AND l
  GROUP BY keyword
)
SELECT CAST(row_number() OVER (ORDER BY recent - earlier DESC, keyword) AS INTEGER) AS rank,
  keyword, recent, earlier, recent - earlier AS growth
FROM kw ORDER BY rank LIMIT 20""")

DAILY_POSTING_FLOW_SQL = with_base("""
, s AS (SELECT DISTINCT snapshot_date, id FROM mart WHERE id IS NOT NULL),
seq AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev_date FROM days),
firsts AS (SELECT id, min(snapshot_date) AS first_day FROM s GROUP BY id)
SELECT d.snapshot_date,
  (SELECT count(*) FROM s WHERE s.snapshot_date = d.snapshot_date) AS postings,
  (SELECT count(*) FROM firsts f WHERE f.first_day = d.snapshot_date) AS new_postings,
  (SELECT count(*) FROM s p WHERE p.snapshot_date = d.prev_date
     AND NOT EXISTS (SELECT 1 FROM s c WHERE c.snapshot_date = d.snapshot_date AND c.id = p.id)) AS closed_postings
FROM seq d""")

DAILY_VIEW_GROWTH_SQL = with_base("""
, per AS (
  SELECT snapshot_date, id, max(read_cnt) AS read_cnt, max(apply_cnt) AS apply_cnt
  FROM mart WHERE id IS NOT NULL GROUP BY ALL
), seq AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev_date FROM days)
SELECT c.snapshot_date, c.id, c.read_cnt - p.read_cnt AS views_gained, c.apply_cnt - p.apply_cnt AS applies_gained
FROM per c JOIN seq s ON s.snapshot_date = c.snapshot_date
JOIN per p ON p.snapshot_date = s.prev_date AND p.id = c.id""")

# Personalised reports

_MATCHES = with_base(_LATEST + f"""
, users AS (
  SELECT user_id, job_name,
    CASE region {" ".join(f"WHEN '{s}' THEN '{d}'" for s, d in PROVINCES.items())} ELSE region END AS want_region,
    education, experience
  FROM profiles WHERE job_name IS NOT NULL
), matches AS (
  SELECT DISTINCT u.user_id, m.id
  FROM users u JOIN latest m ON m.job_name = u.job_name
  WHERE m.id IS NOT NULL
    AND (u.want_region IS NULL OR split_part(m.location_name, ' ', 1) = u.want_region)
    AND (u.education IS NULL OR m.required_education_level_name = u.education)
    AND (u.experience IS NULL OR m.experience_level_name = u.experience)
), facts AS (
  SELECT id, max(read_cnt) AS read_cnt, max(apply_cnt) AS apply_cnt, max(posting_date) AS posting_date,
    min(expiration_date) AS expiration_date, max(snapshot_date) AS l
  FROM latest WHERE id IS NOT NULL GROUP BY id
)
""")

MATCH_PROFILES_SQL = _MATCHES + "SELECT user_id, id FROM matches"


def _top_per_user(value: str, order: str, where: str = "") -> str:
    return _MATCHES + f"""
, ranked AS (
  SELECT m.user_id, m.id, f.{value},
    row_number() OVER (PARTITION BY m.user_id ORDER BY {order}, m.id) AS rank
  FROM matches m JOIN facts f USING (id) {where}
)
SELECT user_id, CAST(rank AS INTEGER) AS rank, id, {value} FROM ranked WHERE rank <= 5"""


TOP_VIEWED_PER_USER_SQL = _top_per_user("read_cnt", "f.read_cnt DESC NULLS LAST")
TOP_APPLIED_PER_USER_SQL = _top_per_user("apply_cnt", "f.apply_cnt DESC NULLS LAST")
NEWEST_PER_USER_SQL = _top_per_user("posting_date", "f.posting_date DESC NULLS LAST")
CLOSING_SOON_PER_USER_SQL = _top_per_user(
    "expiration_date", "f.expiration_date", "WHERE f.expiration_date BETWEEN f.l AND f.l + INTERVAL 3 DAY"
)

MATCHES_PER_USER_SQL = _MATCHES + """
, pc AS (SELECT user_id, count(*) AS postings FROM matches GROUP BY user_id),
cc AS (
  SELECT m.user_id, count(DISTINCT l.company_name) AS companies
  FROM matches m JOIN latest l ON l.id = m.id GROUP BY m.user_id
)
SELECT p.user_id, coalesce(pc.postings, 0) AS postings, coalesce(cc.companies, 0) AS companies
FROM profiles p LEFT JOIN pc USING (user_id) LEFT JOIN cc USING (user_id)"""

# Recommendations

SKILL_JOB_SIMILARITY_SQL = with_base(_LATEST + """
, jobs AS (SELECT DISTINCT job_name FROM latest),
jv AS (SELECT j.job_name, v.embedding FROM jobs j JOIN text_vectors v ON v.text = j.job_name),
uv AS (SELECT p.user_id, v.embedding FROM profiles p JOIN text_vectors v ON v.text = p.skills
       WHERE p.skills IS NOT NULL)
SELECT uv.user_id, jv.job_name,
  CASE WHEN list_dot_product(uv.embedding::DOUBLE[], uv.embedding::DOUBLE[]) > 0
        AND list_dot_product(jv.embedding::DOUBLE[], jv.embedding::DOUBLE[]) > 0
       THEN round(list_cosine_similarity(uv.embedding::DOUBLE[], jv.embedding::DOUBLE[]), 6) END AS score
FROM uv CROSS JOIN jv""")

RECOMMEND_POSTINGS_SQL = SKILL_JOB_SIMILARITY_SQL.replace(
    "\nSELECT uv.user_id, jv.job_name,", "\n, scores AS (SELECT uv.user_id, jv.job_name,", 1
) + """)
, best AS (
  SELECT s.user_id, l.id, max(s.score) AS score
  FROM scores s JOIN (SELECT DISTINCT id, job_name FROM latest WHERE id IS NOT NULL) l USING (job_name)
  WHERE s.score IS NOT NULL GROUP BY ALL
)
SELECT user_id, CAST(rank AS INTEGER) AS rank, id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, id) AS rank FROM best)
WHERE rank <= 5"""

TFIDF_SKILL_MATCH_SQL = with_base(_LATEST + f"""
, docs AS (
  SELECT DISTINCT id, lower(regexp_replace(keyword, {_STRIP}, '', 'g')) AS term
  FROM latest WHERE id IS NOT NULL
), docs2 AS (SELECT * FROM docs WHERE term <> ''),
n AS (SELECT count(DISTINCT id) AS n FROM latest WHERE id IS NOT NULL),
w AS (SELECT term, ln((SELECT n FROM n) / count(*)) AS w FROM docs2 GROUP BY term),
dn AS (SELECT id, sqrt(sum(w * w)) AS norm FROM docs2 JOIN w USING (term) GROUP BY id),
ut AS (
  SELECT DISTINCT user_id, lower(regexp_replace(t, {_STRIP}, '', 'g')) AS term
  FROM profiles, unnest(string_split(skills, ',')) AS s(t) WHERE skills IS NOT NULL
), ut2 AS (SELECT ut.user_id, ut.term, w.w FROM ut JOIN w USING (term) WHERE ut.term <> ''),
un AS (SELECT user_id, sqrt(sum(w * w)) AS norm FROM ut2 GROUP BY user_id),
dots AS (
  SELECT u.user_id, d.id, sum(u.w * u.w) AS dot FROM ut2 u JOIN docs2 d USING (term) GROUP BY ALL
), scored AS (
  SELECT d.user_id, d.id, round(d.dot / (un.norm * dn.norm), 6) AS score
  FROM dots d JOIN un USING (user_id) JOIN dn USING (id)
  WHERE un.norm * dn.norm > 0
)
SELECT user_id, CAST(rank AS INTEGER) AS rank, id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, id) AS rank
  FROM scored WHERE score > 0)
WHERE rank <= 5""")

TITLE_SKILL_SEARCH_SQL = with_base(_LATEST + f"""
, ut AS (
  SELECT DISTINCT user_id, lower(regexp_replace(t, {_STRIP}, '', 'g')) AS term
  FROM profiles, unnest(string_split(skills, ',')) AS s(t) WHERE skills IS NOT NULL
), titles AS (SELECT DISTINCT id, lower(title) AS title FROM latest WHERE id IS NOT NULL AND title IS NOT NULL)
SELECT u.user_id, t.id, count(DISTINCT u.term) AS matched_terms
FROM ut u JOIN titles t ON contains(t.title, u.term) WHERE u.term <> '' GROUP BY ALL""")

# Data quality and dictionaries

_DELIVERED = """
, delivered AS (
  SELECT * FROM feed_items
  WHERE response_id IN (SELECT response_id FROM api_responses WHERE status = 200)
  QUALIFY row_number() OVER (PARTITION BY response_id, item_no) = 1
)
"""


def _valid_instant(text: str) -> str:
    return f"coalesce({_kst_date(text)} IS NOT NULL, false)"


def _digits(text: str) -> str:
    return f"coalesce(regexp_full_match({text}, '[0-9]+'), false)"


QUARANTINE_BAD_ITEMS_SQL = with_base(_DELIVERED + f"""
SELECT response_id, item_no, id, 'id' AS reason FROM delivered WHERE NOT {_digits('id')}
UNION ALL
SELECT response_id, item_no, id, 'posting_date' FROM delivered WHERE NOT {_valid_instant('posting_date')}
UNION ALL
SELECT response_id, item_no, id, 'expiration_date' FROM delivered WHERE NOT {_valid_instant('expiration_date')}
UNION ALL
SELECT response_id, item_no, id, 'counts' FROM delivered WHERE NOT ({_digits('read_cnt')} AND {_digits('apply_cnt')})
UNION ALL
SELECT response_id, item_no, id, 'location' FROM delivered
WHERE position.location.name IS NULL OR position.location.name = ''""")

FILTER_RULE_AUDIT_SQL = with_base(_DELIVERED + """
SELECT position.job_mid_code.code AS job_mid_code, position.industry.code AS industry_code, count(*) AS items,
  coalesce(contains(position.job_mid_code.code, '2'), false)
    AND coalesce(starts_with(position.industry.code, '3'), false) AS kept_substring,
  coalesce(list_contains(string_split_regex(position.job_mid_code.code, '\\s*,\\s*'), '2'), false)
    AND coalesce(starts_with(position.industry.code, '3'), false) AS kept_token
FROM delivered GROUP BY ALL""")

JOB_CODE_DICTIONARY_SQL = with_base(_DELIVERED + """
, lists AS (
  SELECT id, string_split_regex(position.job_code.code, '\\s*,\\s*') AS codes,
    string_split_regex(position.job_code.name, '\\s*,\\s*') AS names
  FROM delivered WHERE position.job_code.code IS NOT NULL AND position.job_code.name IS NOT NULL
), pairs AS (
  SELECT id, unnest(codes) AS job_code, unnest(names) AS job_name FROM lists WHERE len(codes) = len(names)
)
SELECT job_code, job_name, count(DISTINCT id) AS postings FROM pairs GROUP BY ALL""")

_ENTRIES = """
, entries AS (
  SELECT DISTINCT id, unnest(string_split_regex(location_name, '\\s*,\\s*')) AS entry
  FROM lake WHERE location_name IS NOT NULL
)
"""

LOCATION_NORMALIZATION_TABLE_SQL = with_base(_ENTRIES + """
SELECT e.entry, n.location_name, count(DISTINCT e.id) AS postings
FROM entries e JOIN loc_norm n USING (entry) GROUP BY ALL""")

UNKNOWN_PROVINCES_SQL = with_base(_ENTRIES + f"""
, heads AS (SELECT entry, p[1] AS head FROM loc_parts WHERE len(p) > 0)
SELECT h.head, count(DISTINCT e.entry) AS entries, count(DISTINCT e.id) AS postings
FROM entries e JOIN heads h USING (entry)
WHERE h.head NOT IN ({", ".join(f"'{x}'" for kv in PROVINCES.items() for x in kv)})
GROUP BY ALL""")

_LATEST_SLOT = """
, latest_slot_lake AS (
  SELECT * FROM lake WHERE run_ts = (SELECT run_ts FROM days ORDER BY snapshot_date DESC LIMIT 1)
)
"""


def _utc_date(text: str) -> str:
    wall = f"TRY_CAST(regexp_extract({text}, {_ISO}, 1) || ' ' || regexp_extract({text}, {_ISO}, 2) AS TIMESTAMP)"
    shifted = f"CASE WHEN regexp_extract({text}, {_ISO}, 3) = 'Z' THEN {wall} ELSE {wall} - INTERVAL 9 HOUR END"
    return f"CAST({shifted} AS DATE)"


KST_UTC_DAY_MISMATCH_SQL = with_base(_LATEST_SLOT + f"""
, pairs AS (SELECT DISTINCT id, posting_date FROM latest_slot_lake WHERE id IS NOT NULL)
SELECT id, posting_date, {_kst_date('posting_date')} AS kst_date, {_utc_date('posting_date')} AS utc_date
FROM pairs WHERE {_kst_date('posting_date')} <> {_utc_date('posting_date')}""")

EXPERIENCE_BOUNDS_BY_JOB_SQL = with_base(_LATEST_SLOT + """
, jobs AS (
  SELECT id, experience_level_min, experience_level_max,
    unnest(string_split_regex(job_name, '\\s*,\\s*')) AS job_name
  FROM latest_slot_lake WHERE id IS NOT NULL AND job_name IS NOT NULL
)
SELECT job_name, count(DISTINCT id) AS postings, min(experience_level_min) AS min_years,
  max(experience_level_max) AS max_years,
  count(DISTINCT id) FILTER (WHERE experience_level_max IS NULL) AS open_max
FROM jobs GROUP BY ALL""")

NEAR_DUPLICATE_POSTINGS_SQL = with_base(_LATEST_SLOT + f"""
, keyed AS (
  SELECT DISTINCT company_url,
    lower(regexp_replace(regexp_replace(title, '{_WS}+', ' ', 'g'), {_STRIP}, '', 'g')) AS title_key, id
  FROM latest_slot_lake WHERE id IS NOT NULL AND company_url IS NOT NULL AND title IS NOT NULL
), sizes AS (SELECT company_url, title_key, count(*) AS group_size FROM keyed GROUP BY ALL HAVING count(*) >= 2)
SELECT k.company_url, k.title_key, k.id, s.group_size FROM keyed k JOIN sizes s USING (company_url, title_key)""")

# Posting history

POSTING_LIFECYCLE_SQL = with_base("""
, per_slot AS (
  SELECT id, run_ts, max(read_cnt) AS read_cnt, max(apply_cnt) AS apply_cnt, min(company_name) AS company_name
  FROM lake WHERE id IS NOT NULL GROUP BY ALL
)
SELECT id, min(run_ts) AS first_seen, max(run_ts) AS last_seen, count(*) AS slots,
  max(read_cnt) AS max_read_cnt, max(apply_cnt) AS max_apply_cnt, arg_max(company_name, run_ts) AS company_name
FROM per_slot GROUP BY id""")

SLOT_CHANGES_SQL = with_base("""
, seq AS (SELECT run_ts, lag(run_ts) OVER (ORDER BY run_ts) AS prev_run_ts FROM (SELECT DISTINCT run_ts FROM counted)),
s AS (SELECT DISTINCT run_ts, id FROM lake WHERE id IS NOT NULL)
SELECT q.run_ts, q.prev_run_ts,
  (SELECT count(*) FROM s WHERE s.run_ts = q.run_ts) AS postings,
  (SELECT count(*) FROM s c WHERE c.run_ts = q.run_ts
     AND NOT EXISTS (SELECT 1 FROM s p WHERE p.run_ts = q.prev_run_ts AND p.id = c.id)) AS added,
  CASE WHEN q.prev_run_ts IS NULL THEN 0 ELSE
    (SELECT count(*) FROM s p WHERE p.run_ts = q.prev_run_ts
       AND NOT EXISTS (SELECT 1 FROM s c WHERE c.run_ts = q.run_ts AND c.id = p.id)) END AS removed
FROM seq q""")

CURRENT_POSTINGS_SQL = with_base("""
, r AS (
  SELECT * FROM lake WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_ts DESC, response_id DESC, item_no DESC) = 1
)
SELECT id, run_ts AS last_seen, run_ts = (SELECT max(run_ts) FROM lake) AS is_open, title, company_name,
  read_cnt, apply_cnt, expiration_date
FROM r""")

POSTING_HISTORY_SQL = with_base("""
, obs AS (
  SELECT id, run_ts, title, keyword, salary_name, close_type_name, expiration_date FROM lake
  WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, run_ts ORDER BY response_id DESC, item_no DESC) = 1
), marked AS (
  SELECT *, lag(run_ts) OVER w IS NULL OR NOT (
      lag(title) OVER w IS NOT DISTINCT FROM title AND lag(keyword) OVER w IS NOT DISTINCT FROM keyword
      AND lag(salary_name) OVER w IS NOT DISTINCT FROM salary_name
      AND lag(close_type_name) OVER w IS NOT DISTINCT FROM close_type_name
      AND lag(expiration_date) OVER w IS NOT DISTINCT FROM expiration_date) AS starts
  FROM obs WINDOW w AS (PARTITION BY id ORDER BY run_ts)
), v AS (SELECT * FROM marked WHERE starts)
SELECT id, CAST(row_number() OVER w2 AS INTEGER) AS version, run_ts AS valid_from,
  lead(run_ts) OVER w2 AS valid_to, lead(run_ts) OVER w2 IS NULL AS is_current,
  title, keyword, salary_name, close_type_name, expiration_date
FROM v WINDOW w2 AS (PARTITION BY id ORDER BY run_ts)""")

BACKFILL_MART_DAYS_SQL = with_base("""
SELECT * FROM mart WHERE snapshot_date BETWEEN DATE '2025-03-05' AND DATE '2025-03-07'""")

RAW_SNAPSHOTS_SQL = with_base("""
, first_total AS (
  SELECT r.run_ts, r.shard, max(CASE WHEN regexp_full_match(r.total, '[0-9]+') THEN TRY_CAST(r.total AS BIGINT) END) AS total
  FROM api_responses r JOIN counted c USING (run_ts, shard, attempt)
  WHERE r.page IS NULL AND r.status = 200 GROUP BY ALL
), per AS (
  SELECT run_ts, shard, count(*) AS responses FROM slot_resp GROUP BY ALL
), its AS (
  SELECT s.run_ts, s.shard, count(*) AS items FROM items i JOIN slot_resp s USING (response_id) GROUP BY ALL
)
SELECT c.run_ts, c.shard, CAST(make_timestamp(epoch_us(c.run_ts) + 32400000000) AS DATE) AS snapshot_date,
  CAST(hour(make_timestamp(epoch_us(c.run_ts) + 32400000000)) AS INTEGER) AS snapshot_hour,
  c.attempt, coalesce(p.responses, 0) AS responses, coalesce(i.items, 0) AS items, f.total
FROM counted c LEFT JOIN per p USING (run_ts, shard) LEFT JOIN its i USING (run_ts, shard)
LEFT JOIN first_total f USING (run_ts, shard)""")

LAKE_WITHOUT_IDS_SQL = with_base("""
SELECT snapshot_date, snapshot_hour, * EXCLUDE (snapshot_date, snapshot_hour, run_ts, shard, response_id, item_no) FROM lake""")

COMPLETE_SNAPSHOTS_SQL = with_base("""
, delivered AS (
  SELECT DISTINCT run_ts, shard, id FROM lake WHERE id IS NOT NULL
), damaged AS (
  SELECT DISTINCT run_ts, shard FROM counted JOIN api_responses r USING (run_ts, shard, attempt) WHERE r.status <> 200
)
SELECT run_ts, shard, id, false AS recovered, run_ts AS source_run_ts FROM delivered
UNION ALL
SELECT d.run_ts, d.shard, p.id, true, max(p.run_ts) FILTER (p.run_ts < d.run_ts)
FROM damaged d JOIN delivered p USING (shard)
GROUP BY d.run_ts, d.shard, p.id
HAVING bool_or(p.run_ts < d.run_ts) AND bool_or(p.run_ts > d.run_ts) AND NOT bool_or(p.run_ts = d.run_ts)""")

# The mart with each day's slot chosen by arrival instead of by time.
MART_BY_ARRIVAL_SQL = MART_SQL.replace("""
  SELECT snapshot_date, max(run_ts) AS run_ts
  FROM (SELECT DISTINCT run_ts,""", """
  SELECT snapshot_date, arg_max(run_ts, (landed_at, run_ts)) AS run_ts
  FROM (SELECT run_ts, landed_at,""").replace("""AS snapshot_date FROM counted)
  GROUP BY snapshot_date""", """AS snapshot_date
        FROM (SELECT run_ts, max(received_at) AS landed_at
              FROM api_responses JOIN counted USING (run_ts, shard, attempt) GROUP BY run_ts))
  GROUP BY snapshot_date""")

AUDIT_PUBLISHED_MARTS_SQL = with_base(f"""
, runs AS (SELECT DISTINCT run_ts AS t FROM api_responses),
seen AS (
  SELECT r.t, v.version, a.* FROM runs r, (VALUES ('published'), ('complete')) v(version), api_responses a
  WHERE CAST({_kst('a.run_ts')} AS DATE) = CAST({_kst('r.t')} AS DATE) AND a.run_ts <= r.t
    AND (v.version = 'complete' OR a.received_at <= r.t + INTERVAL 10 MINUTE)
), best AS (
  SELECT t, version, run_ts, shard, max(attempt) AS attempt FROM seen WHERE page IS NULL AND status = 200 GROUP BY ALL
), chosen AS (
  SELECT t, version, max(run_ts) AS run_ts FROM best GROUP BY ALL
), ids AS (
  SELECT DISTINCT t, version, i.id
  FROM chosen JOIN best USING (t, version, run_ts) JOIN seen s USING (t, version, run_ts, shard, attempt)
  JOIN items i USING (response_id)
  WHERE s.status = 200 AND i.id IS NOT NULL AND i.keyword IS NOT NULL AND i.position.job_code.name IS NOT NULL
    AND i.position.location.name IS NOT NULL
    AND contains(i.position.job_mid_code.code, '2') AND starts_with(i.position.industry.code, '3')
), p AS (SELECT t, id FROM ids WHERE version = 'published'), c AS (SELECT t, id FROM ids WHERE version = 'complete')
SELECT t AS run_ts, (SELECT run_ts FROM chosen x WHERE x.t = r.t AND version = 'published') AS published_slot,
  (SELECT run_ts FROM chosen x WHERE x.t = r.t AND version = 'complete') AS complete_slot,
  (SELECT count(*) FROM p WHERE p.t = r.t) AS published, (SELECT count(*) FROM c WHERE c.t = r.t) AS complete,
  (SELECT count(*) FROM (SELECT * FROM c EXCEPT SELECT * FROM p) m WHERE m.t = r.t) AS missing,
  (SELECT count(*) FROM (SELECT * FROM p EXCEPT SELECT * FROM c) m WHERE m.t = r.t) AS extra
FROM runs r""")

RESTORED_JOB_NAMES_SQL = JOB_CODE_DICTIONARY_SQL.replace("\nSELECT job_code, job_name,", "\n, dictionary AS (SELECT job_code, job_name,") + """)
, names AS (
  SELECT job_code AS code, job_name AS name FROM dictionary WHERE job_name <> '' AND job_code <> ''
  QUALIFY row_number() OVER (PARTITION BY job_code ORDER BY postings DESC, job_name) = 1
), nameless AS (
  SELECT response_id, item_no, id, job_code FROM lake WHERE job_name IS NULL AND job_code IS NOT NULL
), codes AS (
  SELECT response_id, item_no, unnest(string_split_regex(job_code, '\\s*,\\s*')) AS code,
    generate_subscripts(string_split_regex(job_code, '\\s*,\\s*'), 1) AS place FROM nameless
), restored AS (
  SELECT response_id, item_no, string_agg(name, ',' ORDER BY place) AS job_name FROM codes JOIN names USING (code) GROUP BY ALL
)
SELECT response_id, item_no, id, job_code, job_name FROM nameless LEFT JOIN restored USING (response_id, item_no)"""

LAKE_COLUMN_PROFILE_SQL = with_base(", cells AS (" + " UNION ALL ".join(
    f"SELECT run_ts, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, "
    + ("false" if c in LAKE_INTEGER_COLUMNS else f"coalesce(regexp_replace({c}, {_STRIP}, '', 'g') = '', false)")
    + " AS blank FROM lake" for c in LAKE_COLUMNS
) + """), firsts AS (SELECT column_name, value, min(run_ts) AS run_ts FROM cells WHERE value IS NOT NULL GROUP BY ALL),
fresh AS (SELECT run_ts, column_name, count(*) AS n FROM firsts GROUP BY ALL),
grid AS (SELECT * FROM (SELECT DISTINCT run_ts FROM counted), (SELECT unnest([""" + ", ".join(f"'{c}'" for c in LAKE_COLUMNS) + """]) AS column_name)),
sums AS (
  SELECT run_ts, column_name, count(*) AS row_count, count(*) - count(value) AS nulls, count_if(blank) AS blanks,
    count(DISTINCT value) AS distinct_values
  FROM cells GROUP BY ALL
)
SELECT run_ts, column_name, coalesce(row_count, 0), coalesce(nulls, 0), coalesce(blanks, 0), coalesce(distinct_values, 0), coalesce(n, 0)
FROM grid LEFT JOIN sums USING (run_ts, column_name) LEFT JOIN fresh USING (run_ts, column_name)""")

USER_DASHBOARDS_SQL = _MATCHES + """
, fitting AS (SELECT m.user_id, l.* FROM matches m JOIN latest l USING (id)),
cells AS (
  SELECT user_id, id, 'region' AS panel, split_part(location_name, ' ', 1) AS item, NULL::DATE AS posting_date FROM fitting
  UNION SELECT user_id, id, 'education', required_education_level_name, NULL FROM fitting
  UNION SELECT user_id, id, 'experience', experience_level_name, NULL FROM fitting
  UNION SELECT user_id, id, 'job', job_name, NULL FROM fitting
  UNION SELECT user_id, id, 'keyword', keyword, NULL FROM fitting WHERE keyword <> ''
  UNION SELECT user_id, id, 'benefit', keyword, NULL FROM fitting WHERE keyword <> '' AND keyword IN (SELECT keyword FROM benefit_terms)
  UNION SELECT user_id, id, 'industry', industry_name, posting_date FROM fitting
)
SELECT user_id, panel, item, posting_date, NULL::INTEGER AS rank, count(*) AS postings FROM cells GROUP BY ALL
""" + "".join(
    f"UNION ALL SELECT user_id, '{panel}', id, NULL, rank, NULL FROM ({ranked})\n"
    for panel, ranked in {
        "viewed": TOP_VIEWED_PER_USER_SQL, "applied": TOP_APPLIED_PER_USER_SQL,
        "newest": NEWEST_PER_USER_SQL, "closing": CLOSING_SOON_PER_USER_SQL,
    }.items()
)

SIMILAR_POSTINGS_SQL = with_base(_LATEST + f"""
, raw AS (
  SELECT id, regexp_replace(keyword, {_STRIP}, '', 'g') AS term FROM latest
  UNION SELECT id, regexp_replace(job_name, {_STRIP}, '', 'g') FROM latest
  UNION SELECT id, unnest(regexp_extract_all(title, '[\\p{{L}}\\p{{Nd}}]+')) FROM latest
), terms AS (SELECT DISTINCT id, lower(term) AS term FROM raw WHERE id IS NOT NULL AND term <> ''),
w AS (SELECT term, ln((SELECT count(DISTINCT id) FROM latest) / count(*)) AS w FROM terms GROUP BY term),
norms AS (SELECT id, sqrt(sum(w * w)) AS norm FROM terms JOIN w USING (term) GROUP BY id),
dots AS (
  SELECT a.id, b.id AS similar_id, sum(w * w) AS dot FROM terms a JOIN terms b USING (term) JOIN w USING (term)
  WHERE a.id <> b.id AND w > 0 GROUP BY ALL
), scored AS (
  SELECT d.id, similar_id, round(dot / (a.norm * b.norm), 6) AS score
  FROM dots d JOIN norms a ON a.id = d.id JOIN norms b ON b.id = d.similar_id
)
SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY score DESC, similar_id) AS INTEGER) AS rank, similar_id, score
FROM scored WHERE score > 0 QUALIFY rank <= 5""")

# The comparison without the learned word vectors, which no SQL can state.
RECOMMENDER_HITS_SQL = with_base(_LATEST + f"""
, recommended AS (
  SELECT 'embedding' AS method, user_id, id FROM ({RECOMMEND_POSTINGS_SQL})
  UNION ALL SELECT 'tfidf', user_id, id FROM ({TFIDF_SKILL_MATCH_SQL})
), judged AS (
  SELECT p.job_name, method, EXISTS (SELECT 1 FROM latest l WHERE l.id = r.id AND l.job_name = p.job_name) AS hit
  FROM recommended r JOIN profiles p USING (user_id) WHERE p.job_name IS NOT NULL
)
SELECT p.job_name, count(*) AS users,
  (SELECT count_if(hit) FROM judged j WHERE j.job_name = p.job_name AND method = 'embedding') AS embedding_hits,
  (SELECT avg(CAST(hit AS INTEGER)) FROM judged j WHERE j.job_name = p.job_name AND method = 'embedding') AS embedding_precision,
  (SELECT count_if(hit) FROM judged j WHERE j.job_name = p.job_name AND method = 'tfidf') AS tfidf_hits,
  (SELECT avg(CAST(hit AS INTEGER)) FROM judged j WHERE j.job_name = p.job_name AND method = 'tfidf') AS tfidf_precision
FROM profiles p WHERE p.job_name IS NOT NULL AND p.skills IS NOT NULL GROUP BY p.job_name""")

SKILL_PROFILES_SQL = with_base(f"""
, vocabulary AS (
  SELECT DISTINCT lower(regexp_replace(keyword, {_STRIP}, '', 'g')) AS skill FROM mart
  EXCEPT SELECT lower(regexp_replace(keyword, {_STRIP}, '', 'g')) FROM benefit_terms
), shown AS (
  SELECT user_id, lower(regexp_replace(t, {_STRIP}, '', 'g')) AS skill, 'profile' AS source, 0 AS months
  FROM profiles, unnest(string_split(skills, ',')) AS s(t)
  UNION ALL SELECT user_id, lower(regexp_replace(skill, {_STRIP}, '', 'g')), 'history', CASE WHEN months > 0 THEN months ELSE 0 END FROM skill_history
  UNION ALL SELECT user_id, skill, 'resume', 0 FROM resumes JOIN vocabulary ON contains(lower(body), skill)
    AND skill <> '' AND regexp_matches(lower(body), '(^|[^a-z0-9])' || regexp_escape(skill) || '($|[^a-z0-9])')
)
SELECT user_id, skill, bool_or(source = 'profile') AS in_profile, bool_or(source = 'history') AS in_history,
  bool_or(source = 'resume') AS in_resume, CAST(sum(months) AS BIGINT) AS months
FROM shown WHERE skill <> '' AND user_id IN (SELECT user_id FROM profiles) GROUP BY ALL""")
