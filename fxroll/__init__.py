"""fxroll: foreign-exchange tick and interest-rate analytics on Spark.

Raw tick lines (CSV text, optionally zipped) are parsed with a fixed schema, rolled up to daily
bid/ask statistics per currency pair, stored as partitioned Parquet, and queried together with
monthly short-term interest rates: price and rate series for charts, data-quality reports, and the
relative strength of each currency against an anchor country.

Every operator is a function from DataFrames to a DataFrame built from Spark SQL built-ins, so
Catalyst plans the whole query and the work scales with the cluster.
"""

__version__ = "0.1.0"
