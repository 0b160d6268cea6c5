"""starmart: a retail-order warehouse built as Spark DataFrame jobs.

Delivered order, product and customer records are validated and appended to
raw tables, modelled as an insert-only star schema (three dimensions and an
order fact with stable surrogate keys), summarised into stored aggregates,
checked by severity-tiered quality rules that gate reporting, and exported as
JSON report documents.

Layout:
  functions/  column expressions (blank tests, lenient numbers, dates, money)
  operators/  DataFrame -> DataFrame building blocks (validation, first-wins,
              dense keys, lookups)
  sources/    feed readers, the landing-CSV parser, table storage and sinks
  plans/      the jobs and report queries, each a function of (spark, data_dir)
  streaming/  Structured Streaming versions of ingestion and the fact load
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
