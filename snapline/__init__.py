"""snapline: issue-tracker ingestion and analytics as Spark jobs.

The package turns paginated JSON listings of issues into a validated raw
layer, a day-partitioned warehouse table and a de-duplicated staging view,
and runs reports and data-quality checks over them.  Every job is a
DataFrame plan: Catalyst prunes columns, pushes filters into the Parquet
scan and plans the shuffles.

Layout:
  contract     the issue record contract (types, required fields, enums, aliases)
  functions/   column-expression helpers (JSON, timestamps, HTTP headers)
  sources/     readers: tables, response logs, pages, the raw layer, REST scan
  operators/   reusable DataFrame operators (latest-per-key, validation, sinks, checks)
  plans/       composite jobs and reports built from the operators
  streaming/   Structured Streaming versions of the landing and staging jobs
"""

__version__ = "0.1.0"
