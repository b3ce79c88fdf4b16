"""End-to-end jobs over the raw event tables.

Every job function takes ``(spark, base_dir)``, where ``base_dir`` holds one
Parquet file per table, and returns the job's result as a DataFrame. Jobs
that write tables or files do so under the session's shared folder and return
what they wrote. Reference SQL beside a job states the same result for an
independent engine over the same tables.
"""
