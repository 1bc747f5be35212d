"""Cleaning, normalising and analysing vehicle inspection records on Spark.

* ``roadworthy.functions``: Column expressions (blanks, digit casts, dates,
  verdicts, labels, clustering keys).
* ``roadworthy.operators``: DataFrame operators (edits, recipe steps, dense ids,
  aggregates, quantiles, variant clusters).
* ``roadworthy.sources``: Parquet tables with restartable writes, delimited text.
* ``roadworthy.plans``: the jobs, each a function of ``(spark, folder)``.
* ``roadworthy.streaming``: the streaming forms of cleaning, counts and upserts.

``python -m roadworthy`` runs the whole jobs from the command line.
"""
