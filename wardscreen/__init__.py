"""Screening of hospital, video and interview data as Spark DataFrame jobs.

Subpackages:

- ``functions``: column expressions and distributed helpers shared by the jobs
  (dose parsing, unit flags, skew-safe ordered lag and numbering, exact quantiles).
- ``sources``: table loading, gzip CSV landing, upload archives and workbooks.
- ``operators``: the screening operators, taking and returning DataFrames.
- ``plans``: one job per named query, taking ``(spark, tables_dir)``.
- ``streaming``: the incremental versions of the jobs on Structured Streaming.
- ``api``: the workflow's entry points, DataFrames in and out.

Outputs prioritise records for professional review; they are not diagnoses.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
