"""tessera: trade ingestion, anomaly scoring, classifiers, savings projections
and feed exports, written as Spark DataFrame, MLlib and Structured Streaming jobs.

Layout:
    sources/    readers and writers (declared table schemas, files, the trade store)
    functions/  column expressions shared by many operators
    operators/  DataFrame -> DataFrame building blocks
    plans/      end-to-end queries: read tables, compose operators, return a DataFrame
    streaming/  Structured Streaming jobs over the same operators
"""
