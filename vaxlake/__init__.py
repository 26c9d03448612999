"""vaxlake: a Spark data lake for vaccination dose records.

The package ingests a paginated search service into day-partitioned gzip JSON
(bronze), refines bronze into one flat, typed, deduplicated Parquet table
(silver), and answers dashboard and monitoring questions over silver.

Layout:
    functions  column expressions (casts, labels, JSON, dates)
    operators  DataFrame to DataFrame transforms (refine, unwrap, paging, merge)
    sources    readers and writers (bronze envelopes, silver, catalog, search)
    plans      the jobs: each takes (spark, base_dir) and returns a DataFrame
    streaming  micro-batch versions of the refine and monitoring jobs
"""

__version__ = "0.1.0"
