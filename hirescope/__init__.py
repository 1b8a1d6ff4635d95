"""hirescope: Spark jobs and reports for job postings collected from a paged search API.

Subpackages:

* `functions`: Column expressions (parsing, dates, locations, vectors).
* `sources`: table readers, raw JSON envelopes, the paged search Data Source.
* `operators`: DataFrame -> DataFrame steps (lake, mart, reports, history).
* `plans`: publishing jobs and runnable reports taking (spark, folder).
* `streaming`: incremental refresh and live monitors over landing folders.
"""
