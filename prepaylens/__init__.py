"""prepaylens: mortgage prepayment analytics on Spark.

The library turns a monthly loan-performance tape into next-month prepayment
labels, loan-level features, a logistic prepayment model, month x coupon pool
CPRs, a relative-value backtest against TBA prices, and the diagnostic tables
behind the usual model and trading charts.  Every step is a DataFrame -> DataFrame
operator; the ``plans`` package composes them into named jobs that take a data
folder and return a DataFrame.
"""

__version__ = "0.1.0"
