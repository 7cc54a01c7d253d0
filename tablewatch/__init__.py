"""tablewatch: a rule-driven data-quality monitor on Spark.

Given tables and a table of rules, it checks row counts, missing values,
freshness, duplicate keys, referential integrity and schema drift; keeps a
history of results; raises alerts by severity; and scores each run.
"""

__version__ = "0.1.0"
