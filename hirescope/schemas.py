"""Declared schemas and column lists.

Inputs are read with explicit schemas: every posting leaf is text, exactly as
the API sent it, and parsing happens afterwards with NULL-on-failure casts.
"""

from __future__ import annotations

# One row per HTTP request of a collection run.
RESPONSES_DDL = (
    "response_id bigint, run_ts timestamp, shard int, attempt int, page int, "
    "requested_at timestamp, received_at timestamp, status int, total string, error string"
)

_CODE_NAME = "struct<code: string, name: string>"

# Posting leaves with the API's hyphens written as underscores.
POSTING_FIELDS_DDL = (
    "id string, url string, keyword string, posting_date string, opening_timestamp string, "
    "expiration_date string, read_cnt string, apply_cnt string, "
    "company struct<detail: struct<name: string, href: string>>, "
    "position struct<title: string, "
    f"industry: {_CODE_NAME}, location: {_CODE_NAME}, job_type: {_CODE_NAME}, "
    f"job_mid_code: {_CODE_NAME}, job_code: {_CODE_NAME}, "
    "experience_level: struct<code: string, `min`: string, `max`: string, name: string>, "
    f"required_education_level: {_CODE_NAME}>, "
    f"salary {_CODE_NAME}, close_type {_CODE_NAME}"
)

# One row per posting element of a status-200 response.
FEED_ITEMS_DDL = "response_id bigint, item_no int, " + POSTING_FIELDS_DDL

PROFILES_DDL = (
    "user_id bigint, job_name string, region string, education string, experience string, "
    "skills string"
)
RESUMES_DDL = "user_id bigint, body string"
SKILL_HISTORY_DDL = "entry_id bigint, user_id bigint, skill string, months int"
BENEFIT_TERMS_DDL = "keyword string, category string"
TEXT_VECTORS_DDL = "text string, embedding array<float>"

# The raw JSON envelope the search API returns, with its hyphenated leaf names.
_API_POSTING_DDL = (
    "id string, url string, keyword string, `posting-date` string, "
    "`opening-timestamp` string, `expiration-date` string, `read-cnt` string, "
    "`apply-cnt` string, company struct<detail: struct<name: string, href: string>>, "
    "position struct<title: string, "
    f"industry: {_CODE_NAME}, location: {_CODE_NAME}, `job-type`: {_CODE_NAME}, "
    f"`job-mid-code`: {_CODE_NAME}, `job-code`: {_CODE_NAME}, "
    "`experience-level`: struct<code: string, `min`: string, `max`: string, name: string>, "
    f"`required-education-level`: {_CODE_NAME}>, "
    f"salary: {_CODE_NAME}, `close-type`: {_CODE_NAME}"
)
ENVELOPE_DDL = f"jobs struct<total: string, job: array<struct<{_API_POSTING_DDL}>>>"

# Processed snapshot: output name, path in a feed item, path in an API posting.
LAKE_FIELDS: list[tuple[str, str, str]] = [
    ("url", "url", "url"),
    ("keyword", "keyword", "keyword"),
    ("id", "id", "id"),
    ("posting_date", "posting_date", "`posting-date`"),
    ("opening_date", "opening_timestamp", "`opening-timestamp`"),
    ("expiration_date", "expiration_date", "`expiration-date`"),
    ("read_cnt", "read_cnt", "`read-cnt`"),
    ("apply_cnt", "apply_cnt", "`apply-cnt`"),
    ("company_name", "company.detail.name", "company.detail.name"),
    ("company_url", "company.detail.href", "company.detail.href"),
    ("title", "position.title", "position.title"),
    ("industry_code", "position.industry.code", "position.industry.code"),
    ("industry_name", "position.industry.name", "position.industry.name"),
    ("location_code", "position.location.code", "position.location.code"),
    ("location_name", "position.location.name", "position.location.name"),
    ("job_type_code", "position.job_type.code", "position.`job-type`.code"),
    ("job_type_name", "position.job_type.name", "position.`job-type`.name"),
    ("job_mid_code", "position.job_mid_code.code", "position.`job-mid-code`.code"),
    ("job_mid_name", "position.job_mid_code.name", "position.`job-mid-code`.name"),
    ("job_code", "position.job_code.code", "position.`job-code`.code"),
    ("job_name", "position.job_code.name", "position.`job-code`.name"),
    ("experience_level_code", "position.experience_level.code", "position.`experience-level`.code"),
    ("experience_level_min", "position.experience_level.min", "position.`experience-level`.min"),
    ("experience_level_max", "position.experience_level.max", "position.`experience-level`.max"),
    ("experience_level_name", "position.experience_level.name", "position.`experience-level`.name"),
    (
        "required_education_level_code",
        "position.required_education_level.code",
        "position.`required-education-level`.code",
    ),
    (
        "required_education_level_name",
        "position.required_education_level.name",
        "position.`required-education-level`.name",
    ),
    ("salary_code", "salary.code", "salary.code"),
    ("salary_name", "salary.name", "salary.name"),
    ("close_type_code", "close_type.code", "`close-type`.code"),
    ("close_type_name", "close_type.name", "`close-type`.name"),
]

LAKE_COLUMNS = [name for name, _, _ in LAKE_FIELDS]
LAKE_INTEGER_COLUMNS = ("read_cnt", "apply_cnt", "experience_level_min", "experience_level_max")
SLOT_COLUMNS = ["snapshot_date", "snapshot_hour"]

# Columns the mart drops from the processed snapshot.
MART_DROPPED = [
    "company_url",
    "industry_code",
    "location_code",
    "job_type_code",
    "job_mid_code",
    "job_code",
    "experience_level_code",
    "experience_level_min",
    "experience_level_max",
    "required_education_level_code",
    "salary_code",
    "close_type_code",
]
MART_COLUMNS = [c for c in LAKE_COLUMNS if c not in MART_DROPPED] + ["snapshot_date"]
MART_DATE_COLUMNS = ("posting_date", "opening_date", "expiration_date")

PAGE_SIZE = 110
