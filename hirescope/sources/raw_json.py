"""Raw snapshots: the search API's JSON envelopes as landed files.

Each status-200 response of a slot's counted attempt becomes one line of
UTF-8 JSON holding the response's identity and its envelope
`{"jobs": {"total": ..., "job": [...]}}`, with the API's own (hyphenated)
leaf names and every value exactly as delivered, postings in item order.
Lines are written to one folder per slot (`snapshot_date=D/snapshot_hour=H`)
and a rerun of a slot replaces that folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.functions.dates import BUSINESS_TZ, date_from_path, slot_instant
from hirescope.operators.collection import counted_responses, distinct_items, whole_number
from hirescope.operators.lake import flatten_postings, it_condition
from hirescope.schemas import ENVELOPE_DDL

LINE_DDL = (
    "run_ts timestamp, shard int, attempt int, response_id bigint, page int, "
    + ENVELOPE_DDL
)


def _code_name(path: str) -> Column:
    return F.struct(F.col(f"{path}.code").alias("code"), F.col(f"{path}.name").alias("name"))


def api_posting() -> Column:
    """A feed item as the API sent it, with hyphenated leaf names."""
    experience = F.struct(
        F.col("position.experience_level.code").alias("code"),
        F.col("position.experience_level.min").alias("min"),
        F.col("position.experience_level.max").alias("max"),
        F.col("position.experience_level.name").alias("name"),
    )
    position = F.struct(
        F.col("position.title").alias("title"),
        _code_name("position.industry").alias("industry"),
        _code_name("position.location").alias("location"),
        _code_name("position.job_type").alias("job-type"),
        _code_name("position.job_mid_code").alias("job-mid-code"),
        _code_name("position.job_code").alias("job-code"),
        experience.alias("experience-level"),
        _code_name("position.required_education_level").alias("required-education-level"),
    )
    return F.struct(
        F.col("id"),
        F.col("url"),
        F.col("keyword"),
        F.col("posting_date").alias("posting-date"),
        F.col("opening_timestamp").alias("opening-timestamp"),
        F.col("expiration_date").alias("expiration-date"),
        F.col("read_cnt").alias("read-cnt"),
        F.col("apply_cnt").alias("apply-cnt"),
        F.struct(
            F.struct(
                F.col("company.detail.name").alias("name"), F.col("company.detail.href").alias("href")
            ).alias("detail")
        ).alias("company"),
        position.alias("position"),
        _code_name("salary").alias("salary"),
        _code_name("close_type").alias("close-type"),
    )


def raw_envelopes(responses: DataFrame, items: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    """One row per status-200 response of each counted attempt, with its envelope.

    Postings are gathered per response, which holds at most one page of
    items, so no group grows with the data. They are dealt by response first,
    so that one shuffle serves for removing copies and for gathering.
    """
    landed = counted_responses(responses, tz).join(
        responses.select("response_id", "total"), "response_id", "inner"
    )
    per_response = distinct_items(items.repartition("response_id")).groupBy("response_id").agg(
        F.array_sort(F.collect_list(F.struct("item_no", api_posting().alias("job")))).alias("ordered")
    )
    job_type = per_response.schema["ordered"].dataType.elementType["job"].dataType
    jobs = F.transform(F.col("ordered"), lambda entry: entry["job"])
    no_jobs = F.array_compact(F.array(F.lit(None).cast(job_type)))
    joined = landed.join(per_response, "response_id", "left")
    return joined.select(
        "snapshot_date",
        "snapshot_hour",
        "run_ts",
        "shard",
        "attempt",
        "response_id",
        "page",
        F.struct(F.col("total"), F.coalesce(jobs, no_jobs).alias("job")).alias("jobs"),
    )


def write_raw_snapshots(envelopes: DataFrame, root: str) -> None:
    """Write envelopes as gzipped JSON lines, one folder per slot; rewritten slots are replaced."""
    (
        envelopes.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot_date", "snapshot_hour")
        .json(root, compression="gzip")
    )


def read_raw_json(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read landed envelopes with the declared schema (no inference).

    `multiline=True` reads pretty-printed documents, one envelope per file.
    """
    return spark.read.schema(LINE_DDL).option("multiLine", multiline).json(path)


def raw_snapshot_summary(envelopes: DataFrame) -> DataFrame:
    """Per landed (run_ts, shard): responses, distinct items and the reported total."""
    return envelopes.groupBy("run_ts", "shard", "snapshot_date", "snapshot_hour").agg(
        F.max("attempt").alias("attempt"),
        F.count(F.lit(1)).alias("responses"),
        F.sum(F.size("jobs.job")).cast("bigint").alias("items"),
        F.max(F.when(F.col("page").isNull(), whole_number(F.col("jobs.total")))).alias("total"),
    )


def lake_rows_from_envelopes(envelopes: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    """Processed-snapshot rows from landed envelopes: unnest, filter, flatten."""
    postings = envelopes.select(
        "snapshot_date",
        "snapshot_hour",
        "run_ts",
        "shard",
        "response_id",
        F.posexplode("jobs.job").alias("item_no", "posting"),
    ).select("snapshot_date", "snapshot_hour", "run_ts", "shard", "response_id", "item_no", "posting.*")
    kept = postings.where(
        it_condition(F.col("position.`job-mid-code`.code"), F.col("position.industry.code"))
    )
    return kept.select(
        "snapshot_date",
        "snapshot_hour",
        "run_ts",
        "shard",
        "response_id",
        F.col("item_no").cast("int").alias("item_no"),
        *flatten_postings(kept, api_names=True, tz=tz),
    )


def read_dated_envelopes(spark: SparkSession, path: str) -> DataFrame:
    """Read envelopes kept in `/YYYY/MM/DD/` folders, adding each row's day.

    The day comes from the file's own path; a file outside such a folder
    fails the read rather than landing on a wrong day.
    """
    rows = spark.read.schema(LINE_DDL).json(path)
    return rows.select(
        "*",
        F.col("_metadata.file_path").alias("file_path"),
        date_from_path(F.col("_metadata.file_path")).alias("snapshot_date"),
    )


def read_run_documents(spark: SparkSession, path: str, tz: str = BUSINESS_TZ) -> DataFrame:
    """Read runs stored as one pretty-printed document each, like /YYYY/MM/DD/jobs_10h.json.

    A document holds the postings of all its run's responses. Its slot comes
    from the folder and the hour in the file's name; a file without them fails
    the read.
    """
    rows = spark.read.schema(ENVELOPE_DDL).option("multiLine", True).json(path)
    file = F.col("_metadata.file_path")
    hour = F.regexp_extract(file, r"_([0-9]{2})h\.json$", 1)
    unnamed = F.raise_error(F.concat(F.lit("no hour such as _10h.json in file name: "), file)).cast("int")
    slots = rows.select("jobs", date_from_path(file).alias("snapshot_date"), F.when(hour != "", hour.cast("int")).otherwise(unnamed).alias("snapshot_hour"))
    return slots.select(
        "*", slot_instant(F.col("snapshot_date"), F.col("snapshot_hour"), tz).alias("run_ts"),
        F.lit(None).cast("int").alias("shard"), F.lit(None).cast("bigint").alias("response_id"),
    )


def _with_surplus(left: DataFrame, right: DataFrame) -> DataFrame:
    return left.withColumn("surplus", F.lit(1)).unionByName(right.withColumn("surplus", F.lit(-1)))


def differing_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows that the two tables don't hold equally often, with `surplus`: how much oftener `left` does.

    Both sides are counted in one aggregation, so a row that is repeated very often is no burden.
    """
    return _with_surplus(left, right).groupBy(*left.columns).agg(F.sum("surplus").alias("surplus")).where("surplus != 0")


def same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Whether the two tables hold the same rows equally often. Only the rows' digests are shuffled."""
    # With NULLs and whole timestamps, different rows give different texts.
    options = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    digest = F.unhex(F.sha2(F.to_json(F.struct(*left.columns), options), 256)).alias("digest")
    counts = _with_surplus(left, right).select(digest, "surplus").groupBy("digest").agg(F.sum("surplus").alias("surplus"))
    return counts.where("surplus != 0").isEmpty()
