"""loanlens: credit-risk data work as composable Spark DataFrame jobs.

Raw monthly feeds (customer attributes, financial profiles, clickstream
behaviour and the loan ledger) are cleaned into silver tables, turned into
delinquency labels and point-in-time features, profiled, used to train and
compare classifiers with MLlib, scored in batch and monitored for drift and
accuracy as late labels arrive.

Every job is a function from DataFrames to DataFrames.  The month is always a
column, never a driver loop variable, so one plan handles any number of
months at once.

Sub-packages:

* ``functions``  column expressions (parsing, delinquency, bands)
* ``sources``    table access: feeds, month-partitioned snapshots, registry
* ``operators``  reusable relational building blocks (versions, quantiles,
                 encodings, as-of history, metrics, PSI, histograms)
* ``plans``      the jobs themselves, one module per business area
* ``streaming``  Structured Streaming variants of the landing and state jobs
"""

__version__ = "0.1.0"
