"""bankwatch: incremental banking warehouse loads and rule-based fraud reporting on Spark.

The library turns daily bank feeds (transaction CSV files, terminal and passport-blacklist
workbooks) and changing source tables (cards, accounts, clients) into insert-only fact tables
and type-2 histories, and evaluates five fraud rules over each day's operations.

Everything is a DataFrame-to-DataFrame function; only ``bankwatch.plans.pipeline`` and
``bankwatch.streaming`` write data.
"""

__version__ = "0.1.0"
