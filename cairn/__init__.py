"""cairn: FHIR R4 bundle ingest and clinical analytics on Apache Spark.

The package reads FHIR bundle files, sets unreadable ones aside, flattens
Patient, Condition and Observation resources into typed tables partitioned by
ingest run, keeps a run ledger with quality metrics and rollback, and answers
clinical questions with DataFrame operators built from Spark expressions.

Layout:
    functions/  column expressions (JSON field access, dates, rounding)
    sources/    bundle listing and decoding, the table store
    operators/  DataFrame -> DataFrame transformations (flatten, analytics,
                quality, run ledger)
    plans/      multi-step jobs that write: ingest runs, rollback, cleanup
    streaming/  Structured Streaming ingest of arriving bundles
"""

__version__ = "0.1.0"
