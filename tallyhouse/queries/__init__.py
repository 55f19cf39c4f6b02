"""Entry points for all reports and jobs: `query(spark, source)` returns a DataFrame.

`source` is a directory of staging tables. Reports, KPIs and audits of loaded tables also accept a
built warehouse, in which case they skip cleaning. Queries that write tables take a `target`
directory, which defaults to scratch space.

Staging tables are read using the default calendar. For a different date range, pass any query a
`DatedSource` instead of the directory.
"""
