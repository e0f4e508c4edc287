"""fraglens: cell-free DNA fragment analytics as Spark DataFrame jobs.

Aligned bisulfite reads become per-sample fragment-length, end-motif,
methylation and position features; those are joined into a labelled matrix,
compared between cohorts and used to select and evaluate classifiers by
repeated stratified cross-validation.

Layout:
    sources    readers and writers (alignment records, sample sheet, headers,
               legacy result files, published tables)
    functions  column expressions and small numeric helpers
    operators  DataFrame -> DataFrame building blocks
    plans      end-to-end jobs over a folder of tables
    streaming  incremental versions of the per-sample summaries
"""

__version__ = "0.1.0"
