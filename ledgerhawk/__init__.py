"""ledgerhawk: a Spark-native daily card-transaction warehouse load and fraud report.

The package turns raw daily feeds (transaction text files, terminal and blacklist
workbooks, daily reads of the bank's client, account and card tables) into typed
fact tables, type-2 histories and an accumulating fraud report, and offers
analytics on top of them.  Every operator is a function from DataFrames to a
DataFrame; reading and writing happen only at the edges (``sources`` and
``plans``).
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
