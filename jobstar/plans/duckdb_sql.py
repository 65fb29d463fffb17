"""DuckDB SQL that states what the jobs return, used to test them.

The tables are expected as views under their own names (``postings``, ``envelopes``,
``landed_files``, ``load_runs``, ``requirement_dictionary``, ``requested_categories``).
``SNAPSHOT_CTES`` derives the valid snapshots, the staged jobs, the requirement ids and
the marts; each query constant is a final ``SELECT`` over those common tables.
"""

from __future__ import annotations

_TIME = r"(\d{4}/\d{2}/\d{2}/\d{2}_\d{2}_\d{2})"
_FMT = "%Y/%m/%d/%H_%M_%S"
_NULL = "_dbt_utils_surrogate_key_null_"


def _text(doc: str, path: str) -> str:
    """A JSON field read as text the way a string-typed schema field reads it."""
    return (f"(CASE json_type({doc}, '{path}') WHEN 'VARCHAR' THEN json_extract_string({doc}, '{path}') "
            f"WHEN 'NULL' THEN NULL ELSE CAST(json_extract({doc}, '{path}') AS VARCHAR) END)")


def _number(doc: str, path: str) -> str:
    return (f"(CASE WHEN json_type({doc}, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') "
            f"THEN CAST(json_extract({doc}, '{path}') AS DOUBLE) END)")


def _num_text(c: str) -> str:
    return f"regexp_replace(CAST(CAST({c} AS DECIMAL(38,6)) AS VARCHAR), '\\.?0+$', '')"


def _key(parts: list[tuple[str, bool]]) -> str:
    inner = ", ".join(f"coalesce({_num_text(c) if n else c}, '{_NULL}')" for c, n in parts)
    return f"md5(concat_ws('-', {inner}))"


_SALARY_KEY = _key([("salary_from", True), ("salary_to", True), ("salary_type", False), ("salary_currency", False)])

# Common tables: landed objects, valid snapshots, staged jobs, mentions, ids and marts.
SNAPSHOT_CTES = f"""
landed AS (
  SELECT path, modified_at, size_bytes,
         try_strptime(regexp_extract(path, '^raw/job_postings/{_TIME}(\\.json$|/)', 1), '{_FMT}') AS ts
  FROM landed_files),
landed_kind AS (
  SELECT *, CASE
    WHEN regexp_matches(path, '^raw/job_postings/\\d{{4}}/\\d{{2}}/\\d{{2}}/\\d{{2}}_\\d{{2}}_\\d{{2}}\\.json$') AND ts IS NOT NULL THEN 'envelope'
    WHEN regexp_matches(path, '^raw/job_postings/\\d{{4}}/\\d{{2}}/\\d{{2}}/\\d{{2}}_\\d{{2}}_\\d{{2}}/[^/]+\\.json$') AND ts IS NOT NULL THEN 'part'
    WHEN regexp_matches(path, '^raw/job_postings/\\d{{4}}/\\d{{2}}/\\d{{2}}/\\d{{2}}_\\d{{2}}_\\d{{2}}/_SUCCESS$') AND ts IS NOT NULL THEN 'marker'
    ELSE 'other' END AS kind
  FROM landed),
landed_snap AS (
  SELECT *, CASE WHEN kind = 'envelope' THEN regexp_replace(path, '\\.json$', '')
                 WHEN kind IN ('part', 'marker') THEN regexp_replace(path, '/[^/]*$', '') END AS snapshot
  FROM landed_kind),
complete AS (SELECT DISTINCT snapshot AS folder FROM landed_snap WHERE kind = 'marker'),
env_status AS (
  SELECT path, body, CASE
    WHEN body IS NULL OR body = '' THEN 'empty'
    WHEN NOT json_valid(body) THEN 'not_json'
    WHEN json_type(body) <> 'OBJECT' OR coalesce(json_type(body, '$.postings'), 'NULL') <> 'ARRAY' THEN 'no_postings'
  END AS reason
  FROM envelopes),
validated AS (
  SELECT l.path, l.kind, l.snapshot, l.ts AS snapshot_ts, l.modified_at, CASE
    WHEN l.kind = 'envelope' THEN CASE WHEN l.size_bytes = 0 OR e.path IS NULL THEN 'empty' ELSE e.reason END
    WHEN l.kind IN ('part', 'marker') THEN CASE WHEN c.folder IS NULL THEN 'incomplete' END
    ELSE 'unexpected' END AS reason
  FROM landed_snap l LEFT JOIN env_status e ON e.path = l.path LEFT JOIN complete c ON c.folder = l.snapshot),
valid_snapshots AS (
  SELECT path AS snapshot_path, snapshot_ts, 'envelope' AS layout, modified_at AS arrived_at
  FROM validated WHERE kind = 'envelope' AND reason IS NULL
  UNION ALL
  SELECT snapshot, snapshot_ts, 'jsonl', modified_at FROM validated WHERE kind = 'marker' AND reason IS NULL),
env_lists AS (
  SELECT path, json_extract(body, '$.postings[*]') AS els,
         try_strptime(regexp_extract(path, '^raw/job_postings/{_TIME}(\\.json$|/|$)', 1), '{_FMT}') AS snapshot_ts
  FROM env_status WHERE reason IS NULL),
env_elems AS (
  SELECT path AS snapshot_path, snapshot_ts, path AS source, unnest(els) AS e,
         CAST(generate_subscripts(els, 1) - 1 AS BIGINT) AS pos
  FROM env_lists WHERE snapshot_ts IS NOT NULL),
env_rows AS (
  SELECT snapshot_path, snapshot_ts, pos, source,
    {_text('e', '$.id')} AS id, {_text('e', '$.name')} AS name, {_text('e', '$.title')} AS title,
    {_text('e', '$.category')} AS category, {_text('e', '$.reference')} AS reference,
    CASE WHEN json_type(e, '$.seniority') = 'ARRAY' THEN {_text('e', '$.seniority[0]')} END AS seniority1,
    CASE WHEN json_type(e, '$.location') = 'OBJECT' AND json_type(e, '$.location.places') = 'ARRAY'
              AND json_type(e, '$.location.places[0]') = 'OBJECT'
         THEN {_text('e', '$.location.places[0].city')} END AS city,
    {_number('e', '$.salary.from')} AS salary_from, {_number('e', '$.salary.to')} AS salary_to,
    CASE WHEN json_type(e, '$.salary') = 'OBJECT' THEN {_text('e', '$.salary.type')} END AS salary_type,
    CASE WHEN json_type(e, '$.salary') = 'OBJECT' THEN {_text('e', '$.salary.currency')} END AS salary_currency,
    CASE WHEN json_type(e, '$.tiles') = 'OBJECT' AND json_type(e, '$.tiles.values') = 'ARRAY'
         THEN json_extract(e, '$.tiles.values[*]') END AS tiles
  FROM env_elems),
jsonl_src AS (
  SELECT DISTINCT ON (source_file, pos) *, regexp_replace(source_file, '/[^/]*$', '') AS folder FROM postings),
jsonl_rows AS (
  SELECT folder AS snapshot_path,
    try_strptime(regexp_extract(folder, '^raw/job_postings/{_TIME}(\\.json$|/|$)', 1), '{_FMT}') AS snapshot_ts,
    pos, source_file AS source, id, name, title, category, reference, seniority[1] AS seniority1,
    location.places[1].city AS city, salary."from" AS salary_from, salary."to" AS salary_to,
    salary."type" AS salary_type, salary.currency AS salary_currency, tiles."values" AS tiles
  FROM jsonl_src WHERE folder IN (SELECT folder FROM complete)),
all_rows AS (
  SELECT snapshot_path, snapshot_ts, pos, source, id, name, title, category, reference, seniority1, city,
         salary_from, salary_to, salary_type, salary_currency FROM env_rows
  UNION ALL
  SELECT snapshot_path, snapshot_ts, pos, source, id, name, title, category, reference, seniority1, city,
         salary_from, salary_to, salary_type, salary_currency FROM jsonl_rows WHERE snapshot_ts IS NOT NULL),
tile_rows AS (
  SELECT snapshot_path, pos, tile_pos, {_text('t', '$.type')} AS tile_type, {_text('t', '$.value')} AS name
  FROM (SELECT snapshot_path, pos, unnest(tiles) AS t, CAST(generate_subscripts(tiles, 1) - 1 AS BIGINT) AS tile_pos
        FROM env_rows WHERE tiles IS NOT NULL)
  UNION ALL
  SELECT snapshot_path, pos, tile_pos, t."type", t."value"
  FROM (SELECT snapshot_path, pos, unnest(tiles) AS t, CAST(generate_subscripts(tiles, 1) - 1 AS BIGINT) AS tile_pos
        FROM jsonl_rows WHERE tiles IS NOT NULL AND snapshot_ts IS NOT NULL)),
staged AS (
  SELECT snapshot_path, id AS job_id, name AS company_name, title, category, seniority1 AS seniority, reference,
         round(salary_from, 6) AS salary_from, round(salary_to, 6) AS salary_to, salary_type, salary_currency,
         city, snapshot_ts AS scraped_at, pos
  FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_path, reference ORDER BY pos) AS rn FROM all_rows)
  WHERE rn = 1),
mentions AS (
  SELECT s.snapshot_path, s.scraped_at AS snapshot_ts, s.pos, t.tile_pos, s.job_id, t.name AS requirement_name
  FROM staged s JOIN tile_rows t ON t.snapshot_path = s.snapshot_path AND t.pos = s.pos
  WHERE t.tile_type = 'requirement'),
stored AS (
  SELECT CASE WHEN TRY_CAST(regexp_replace(requirement_id, '^\\s+|\\s+$', '', 'g') AS DECIMAL(38,9))
                   = floor(TRY_CAST(regexp_replace(requirement_id, '^\\s+|\\s+$', '', 'g') AS DECIMAL(38,9)))
              THEN TRY_CAST(TRY_CAST(regexp_replace(requirement_id, '^\\s+|\\s+$', '', 'g') AS DECIMAL(38,9)) AS BIGINT)
         END AS requirement_id,
         requirement_name, scraped_at, requirement_id AS raw_id
  FROM requirement_dictionary),
first_mention AS (
  SELECT requirement_name, snapshot_ts AS first_ts, pos AS first_pos, tile_pos AS first_tile_pos, mentions
  FROM (SELECT *, row_number() OVER (PARTITION BY requirement_name ORDER BY snapshot_ts, pos, tile_pos) AS rn,
               count(*) OVER (PARTITION BY requirement_name) AS mentions FROM mentions)
  WHERE rn = 1),
new_names AS (
  SELECT f.* FROM first_mention f
  WHERE NOT EXISTS (SELECT 1 FROM stored d WHERE d.requirement_name IS NOT DISTINCT FROM f.requirement_name)),
assigned AS (
  SELECT CAST((SELECT coalesce(max(requirement_id), 0) FROM stored)
              + row_number() OVER (ORDER BY first_ts, first_pos, first_tile_pos, requirement_name IS NULL,
                                   requirement_name) AS BIGINT) AS requirement_id,
         requirement_name, first_ts AS scraped_at
  FROM new_names),
dictionary AS (
  SELECT requirement_id, requirement_name, scraped_at FROM stored
  UNION ALL SELECT requirement_id, requirement_name, scraped_at FROM assigned),
name_map AS (
  SELECT requirement_name, requirement_id FROM (
    SELECT *, row_number() OVER (PARTITION BY requirement_name
                                 ORDER BY scraped_at DESC NULLS LAST, requirement_id DESC NULLS LAST) AS rn
    FROM dictionary) WHERE rn = 1),
encoded AS (
  SELECT m.*, n.requirement_id FROM mentions m
  LEFT JOIN name_map n ON n.requirement_name IS NOT DISTINCT FROM m.requirement_name),
dim_companies AS (
  SELECT {_key([("company_name", False)])} AS company_id, company_name, max(scraped_at) AS scraped_at
  FROM staged GROUP BY company_name),
dim_categories AS (
  SELECT {_key([("category", False)])} AS category_id, category AS category_name, max(scraped_at) AS scraped_at
  FROM staged GROUP BY category),
dim_seniority AS (
  SELECT {_key([("seniority", False)])} AS seniority_id, seniority AS seniority_level, max(scraped_at) AS scraped_at
  FROM staged GROUP BY seniority),
dim_salary_ranges AS (
  SELECT {_SALARY_KEY} AS salary_id, salary_from, salary_to, salary_type, salary_currency, max(scraped_at) AS scraped_at
  FROM staged GROUP BY salary_from, salary_to, salary_type, salary_currency),
dim_requirements AS (SELECT requirement_id, requirement_name, scraped_at FROM dictionary),
fact_rows AS (
  SELECT job_id,
    CASE WHEN company_name IS NOT NULL THEN {_key([("company_name", False)])} END AS company_id,
    CASE WHEN category IS NOT NULL THEN {_key([("category", False)])} END AS category_id,
    CASE WHEN salary_from IS NOT NULL AND salary_to IS NOT NULL AND salary_type IS NOT NULL
              AND salary_currency IS NOT NULL THEN {_SALARY_KEY} END AS salary_id,
    CASE WHEN seniority IS NOT NULL THEN {_key([("seniority", False)])} END AS seniority_id,
    title, reference, scraped_at, city, CAST(1 AS BIGINT) AS row_num, snapshot_path, pos
  FROM staged),
fct_jobs AS (
  SELECT job_id, company_id, category_id, salary_id, seniority_id, title, reference, scraped_at, city, row_num
  FROM (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY scraped_at DESC, snapshot_path DESC, pos) AS rn
        FROM fact_rows WHERE job_id IS NOT NULL) WHERE rn = 1
  UNION ALL
  SELECT job_id, company_id, category_id, salary_id, seniority_id, title, reference, scraped_at, city, row_num
  FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_path ORDER BY pos) AS rn
        FROM fact_rows WHERE job_id IS NULL) WHERE rn = 1),
fct_job_requirements AS (
  SELECT job_id, requirement_id, max(snapshot_ts) AS scraped_at FROM encoded
  WHERE job_id IS NOT NULL AND requirement_id IS NOT NULL GROUP BY job_id, requirement_id
  UNION ALL
  SELECT job_id, requirement_id, max(snapshot_ts) FROM encoded
  WHERE job_id IS NULL OR requirement_id IS NULL GROUP BY snapshot_path, job_id, requirement_id),
bridge_pairs AS (
  SELECT DISTINCT job_id, requirement_id FROM fct_job_requirements
  WHERE job_id IS NOT NULL AND requirement_id IS NOT NULL)
"""

VALIDATE_SNAPSHOTS = "SELECT path, kind, snapshot, snapshot_ts, reason IS NULL AS valid, reason FROM validated"
STG_JOBS = """SELECT job_id, company_name, title, category, seniority, reference, salary_from, salary_to,
  salary_type, salary_currency, city, scraped_at, pos FROM staged"""
STG_REQUIREMENTS = "SELECT requirement_id, requirement_name, scraped_at FROM assigned"
STG_JOB_REQUIREMENTS = "SELECT job_id, requirement_id, snapshot_ts AS scraped_at FROM encoded"
FIRST_MENTION = "SELECT * FROM first_mention"
NEW_REQUIREMENTS = "SELECT requirement_name, first_ts FROM new_names"
ASSIGN_SEQUENTIAL_IDS = "SELECT requirement_id, requirement_name FROM assigned"
EXTEND_DICTIONARY = """SELECT requirement_id, requirement_name, false AS is_new FROM stored
  UNION ALL SELECT requirement_id, requirement_name, true FROM assigned"""
ENCODE_REQUIREMENTS = "SELECT snapshot_ts, pos, tile_pos, job_id, requirement_name, requirement_id FROM encoded"
DIM_COMPANIES = "SELECT * FROM dim_companies"
DIM_CATEGORIES = "SELECT * FROM dim_categories"
DIM_SENIORITY = "SELECT * FROM dim_seniority"
DIM_SALARY_RANGES = "SELECT * FROM dim_salary_ranges"
DIM_REQUIREMENTS = "SELECT * FROM dim_requirements"
FCT_JOBS = "SELECT * FROM fct_jobs"
FCT_JOB_REQUIREMENTS = "SELECT * FROM fct_job_requirements"
TOP_REQUIREMENTS = """SELECT CAST(row_number() OVER (ORDER BY jobs DESC, requirement_name NULLS LAST, requirement_id) AS BIGINT) AS rank,
  requirement_id, requirement_name, jobs FROM (
  SELECT b.requirement_id, n.requirement_name, count(DISTINCT b.job_id) AS jobs
  FROM fct_job_requirements b
  LEFT JOIN (SELECT requirement_id, min(requirement_name) AS requirement_name FROM dim_requirements GROUP BY 1) n
    ON n.requirement_id = b.requirement_id
  WHERE b.job_id IS NOT NULL GROUP BY b.requirement_id, n.requirement_name)
QUALIFY rank <= 10"""
RAW_SNAPSHOT_COUNTS = "SELECT snapshot_ts, count(*) AS postings FROM all_rows GROUP BY snapshot_ts"
LOAD_RUN_AUDIT = """SELECT snapshot_path, count(*) AS attempts, count_if(status = 'failed') AS failures,
  arg_max(status, (started_at, run_id)) AS final_status, min(started_at) AS first_started,
  CAST(coalesce(sum(CASE WHEN finished_at IS NOT NULL THEN date_diff('second', started_at, finished_at) END), 0) AS BIGINT) AS busy_seconds,
  count_if(finished_at IS NULL) AS unfinished
FROM load_runs GROUP BY snapshot_path"""
HIGH_WATER_MARK = f"""SELECT coalesce(max(try_strptime(regexp_extract(snapshot_path,
  '^raw/job_postings/{_TIME}(\\.json$|/|$)', 1), '{_FMT}')), TIMESTAMP '1970-01-01 00:00:00') AS mark
FROM load_runs WHERE status = 'committed'"""
COERCE_NUMERIC = "SELECT raw_id, requirement_id FROM stored"
DICTIONARY_SCAN = "SELECT requirement_id, requirement_name FROM stored"
MAX_REQUIREMENT_ID = "SELECT CAST(coalesce(max(requirement_id), 0) AS BIGINT) AS max_id FROM stored"
COMPANY_HIRING_ACTIVITY = """SELECT d.company_id, d.company_name, CAST(coalesce(f.n, 0) AS BIGINT) AS jobs,
  coalesce(f.n, 0) / (SELECT count(*) FROM fct_jobs) AS share, d.scraped_at AS last_seen
FROM dim_companies d LEFT JOIN (SELECT company_id, count(*) AS n FROM fct_jobs GROUP BY 1) f ON f.company_id = d.company_id"""
POSTING_LIFETIME = """SELECT job_id, min(scraped_at) AS first_seen, max(scraped_at) AS last_seen,
  count(DISTINCT scraped_at) AS snapshots, max(scraped_at) = (SELECT max(snapshot_ts) FROM valid_snapshots) AS open
FROM staged WHERE job_id IS NOT NULL GROUP BY job_id"""
REPOST_DETECTION = """SELECT reference, count(DISTINCT job_id) AS job_ids, count(DISTINCT company_id) AS companies,
  min(scraped_at) AS first_seen, max(scraped_at) AS last_seen
FROM fct_jobs WHERE reference IS NOT NULL AND job_id IS NOT NULL GROUP BY reference HAVING count(DISTINCT job_id) >= 2"""
REQUIREMENT_TREND = """SELECT snapshot_ts, requirement_id, count(*) AS jobs FROM
  (SELECT DISTINCT snapshot_path, snapshot_ts, pos, requirement_id FROM encoded) GROUP BY snapshot_ts, requirement_id"""
COLLAPSE_PAIRS = """SELECT snapshot_ts, job_id, requirement_id, count(*) AS mentions FROM encoded
  GROUP BY snapshot_ts, job_id, requirement_id"""
LATEST_JOB = """SELECT scraped_at AS snapshot_ts, job_id, min(pos) AS pos, count(*) AS listed FROM staged
  GROUP BY snapshot_path, scraped_at, job_id"""
SALARY_BY_CATEGORY_SENIORITY = """SELECT c.category_name, s.seniority_level, d.salary_currency, d.salary_type,
  count(*) AS jobs, min(d.salary_from) AS min_from, max(d.salary_from) AS max_from, avg(d.salary_from) AS avg_from,
  avg(d.salary_to) AS avg_to
FROM fct_jobs f JOIN dim_salary_ranges d ON d.salary_id = f.salary_id
LEFT JOIN dim_categories c ON c.category_id = f.category_id LEFT JOIN dim_seniority s ON s.seniority_id = f.seniority_id
GROUP BY 1, 2, 3, 4"""
REQUIREMENT_COOCCURRENCE = """SELECT a.requirement_id AS requirement_a, b.requirement_id AS requirement_b, count(*) AS jobs
FROM bridge_pairs a JOIN bridge_pairs b ON a.job_id = b.job_id AND a.requirement_id < b.requirement_id GROUP BY 1, 2"""
CATEGORY_FILTER = """SELECT DISTINCT ON (source_file, pos) source_file, pos, id, category FROM postings
  WHERE category IN (SELECT category FROM requested_categories)"""
FIRST_CITY = "SELECT DISTINCT ON (source_file, pos) source_file, pos, location.places[1].city AS city FROM postings"
FIRST_SENIORITY = "SELECT DISTINCT ON (source_file, pos) source_file, pos, seniority[1] AS seniority FROM postings"
EXPLODE_TILES = """SELECT source_file, pos, tile_pos, t."type" AS tile_type, t."value" AS tile_value FROM (
  SELECT source_file, pos, unnest(tiles."values") AS t, CAST(generate_subscripts(tiles."values", 1) - 1 AS BIGINT) AS tile_pos
  FROM (SELECT DISTINCT ON (source_file, pos) * FROM postings))"""
SNAPSHOT_PATH = f"""SELECT path, ts AS snapshot_ts,
  CASE WHEN ts IS NOT NULL THEN 'raw/job_postings/' || strftime(ts, '{_FMT}') END AS rebuilt FROM landed"""
LANDING_LATENCY = """SELECT snapshot_path, snapshot_ts, arrived_at, date_diff('second', snapshot_ts, arrived_at) AS delay_seconds,
  coalesce((SELECT min(o.arrived_at) FROM valid_snapshots o WHERE o.snapshot_ts > v.snapshot_ts) < arrived_at, false) AS late
FROM valid_snapshots v"""
UNNEST_POSTINGS = "SELECT source AS path, pos, id, name FROM env_rows"
NEWEST_POSTINGS = """SELECT CAST(row_number() OVER (ORDER BY snapshot_ts DESC, pos, source) AS BIGINT) AS rank,
  snapshot_ts, pos, id, title FROM all_rows QUALIFY rank <= 50"""
SNAPSHOT_QUOTA = f"""SELECT snapshot_ts, pos, id FROM all_rows
  WHERE pos < CASE WHEN snapshot_ts = (SELECT min(snapshot_ts) FROM (
    SELECT snapshot_ts FROM env_lists WHERE snapshot_ts IS NOT NULL
    UNION ALL SELECT try_strptime(regexp_extract(folder, '^raw/job_postings/{_TIME}(\\.json$|/|$)', 1), '{_FMT}')
    FROM complete)) THEN 1500 ELSE 50 END"""
DEDUP_KEEP_FIRST = "SELECT scraped_at AS snapshot_ts, pos, job_id AS id, reference FROM staged"

LAST_SEEN_BY_KEY = """SELECT 'company_name' AS attribute, company_name AS value, max(scraped_at) AS last_seen
  FROM staged GROUP BY company_name
UNION ALL SELECT 'category', category, max(scraped_at) FROM staged GROUP BY category
UNION ALL SELECT 'seniority', seniority, max(scraped_at) FROM staged GROUP BY seniority"""
LAST_SEEN_BY_SALARY = """SELECT salary_from, salary_to, salary_type, salary_currency, max(scraped_at) AS last_seen
  FROM staged GROUP BY salary_from, salary_to, salary_type, salary_currency"""
SURROGATE_KEY = f"""SELECT salary_from, salary_to, salary_type, salary_currency, {_SALARY_KEY} AS key FROM (
  SELECT DISTINCT salary."from" AS salary_from, salary."to" AS salary_to, salary."type" AS salary_type,
         salary.currency AS salary_currency FROM postings)"""
LOOKUP_COMPANY = """SELECT s.scraped_at, s.pos, s.company_name, d.company_id FROM staged s
  LEFT JOIN dim_companies d ON d.company_name = s.company_name"""
LOOKUP_CATEGORY = """SELECT s.scraped_at, s.pos, s.category, d.category_id FROM staged s
  LEFT JOIN dim_categories d ON d.category_name = s.category"""
LOOKUP_SENIORITY = """SELECT s.scraped_at, s.pos, s.seniority, d.seniority_id FROM staged s
  LEFT JOIN dim_seniority d ON d.seniority_level = s.seniority"""
LOOKUP_SALARY = """SELECT s.scraped_at, s.pos, d.salary_id FROM staged s
  LEFT JOIN dim_salary_ranges d ON d.salary_from = s.salary_from AND d.salary_to = s.salary_to
   AND d.salary_type = s.salary_type AND d.salary_currency = s.salary_currency"""
CITY_DEMAND = "SELECT nfc_normalize(city) AS city, count(*) AS jobs FROM fct_jobs GROUP BY 1"
HIGH_WATER_FILTER = f"""SELECT scraped_at AS snapshot_ts, pos, job_id FROM staged
  WHERE scraped_at > ({HIGH_WATER_MARK})"""
STAMP_BATCH = f"""SELECT path AS snapshot_path, snapshot_ts AS scraped_at,
  strftime(snapshot_ts, '%Y-%m-%d %H:%M:%S') AS scraped_at_text FROM env_lists WHERE snapshot_ts IS NOT NULL
UNION ALL
SELECT folder, ts, strftime(ts, '%Y-%m-%d %H:%M:%S') FROM (
  SELECT folder, try_strptime(regexp_extract(folder, '^raw/job_postings/{_TIME}(\\.json$|/|$)', 1), '{_FMT}') AS ts
  FROM complete) WHERE ts IS NOT NULL"""

_QUERIES = {
    "last_seen_by_key": LAST_SEEN_BY_KEY,
    "last_seen_by_salary": LAST_SEEN_BY_SALARY,
    "surrogate_key": SURROGATE_KEY,
    "lookup_company": LOOKUP_COMPANY,
    "lookup_category": LOOKUP_CATEGORY,
    "lookup_seniority": LOOKUP_SENIORITY,
    "lookup_salary": LOOKUP_SALARY,
    "city_demand": CITY_DEMAND,
    "high_water_filter": HIGH_WATER_FILTER,
    "stamp_batch": STAMP_BATCH,
    "validate_snapshots": VALIDATE_SNAPSHOTS,
    "stg_jobs": STG_JOBS,
    "stg_requirements": STG_REQUIREMENTS,
    "stg_job_requirements": STG_JOB_REQUIREMENTS,
    "first_mention": FIRST_MENTION,
    "new_requirements": NEW_REQUIREMENTS,
    "assign_sequential_ids": ASSIGN_SEQUENTIAL_IDS,
    "extend_dictionary": EXTEND_DICTIONARY,
    "encode_requirements": ENCODE_REQUIREMENTS,
    "dim_companies": DIM_COMPANIES,
    "dim_categories": DIM_CATEGORIES,
    "dim_seniority": DIM_SENIORITY,
    "dim_salary_ranges": DIM_SALARY_RANGES,
    "dim_requirements": DIM_REQUIREMENTS,
    "fct_jobs": FCT_JOBS,
    "fct_job_requirements": FCT_JOB_REQUIREMENTS,
    "top_requirements": TOP_REQUIREMENTS,
    "load_run_audit": LOAD_RUN_AUDIT,
    "high_water_mark": HIGH_WATER_MARK,
    "coerce_numeric": COERCE_NUMERIC,
    "dictionary_scan": DICTIONARY_SCAN,
    "max_requirement_id": MAX_REQUIREMENT_ID,
    "company_hiring_activity": COMPANY_HIRING_ACTIVITY,
    "posting_lifetime": POSTING_LIFETIME,
    "repost_detection": REPOST_DETECTION,
    "requirement_trend": REQUIREMENT_TREND,
    "collapse_pairs": COLLAPSE_PAIRS,
    "latest_job": LATEST_JOB,
    "salary_by_category_seniority": SALARY_BY_CATEGORY_SENIORITY,
    "requirement_cooccurrence": REQUIREMENT_COOCCURRENCE,
    "category_filter": CATEGORY_FILTER,
    "first_city": FIRST_CITY,
    "first_seniority": FIRST_SENIORITY,
    "explode_tiles": EXPLODE_TILES,
    "snapshot_path": SNAPSHOT_PATH,
    "landing_latency": LANDING_LATENCY,
    "unnest_postings": UNNEST_POSTINGS,
    "newest_postings": NEWEST_POSTINGS,
    "snapshot_quota": SNAPSHOT_QUOTA,
    "dedup_keep_first": DEDUP_KEEP_FIRST,
}


def query(name: str) -> str:
    """Full SQL for one query: the common tables, then its final SELECT."""
    return f"WITH {SNAPSHOT_CTES}\n{_QUERIES[name]}"


def all_queries() -> dict[str, str]:
    return {name: query(name) for name in _QUERIES}
