"""ledgerline: sales-ledger analytics on Spark.

Profiles raw invoice lines, lands them as Parquet (bronze), cleans and
deduplicates them into a partitioned feature table (gold), reports rankings and
trends, applies delivered line changes, and trains, evaluates and applies
regression models, all as DataFrame and MLlib operators.
"""

__version__ = "0.1.0"
