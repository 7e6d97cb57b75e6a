"""Ready-to-run jobs and reports.

Every public function in these modules takes ``(spark, data_dir)``, where ``data_dir`` holds the
input tables, and returns its result as a DataFrame. Functions that persist data also take a
``workspace`` path. Reusing a workspace resumes from its saved state; omitting it creates a new
one under the session's ``spark.checkpoint.dir``.
"""
