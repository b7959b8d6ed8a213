"""Named jobs.  Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding the delivered tables as ``<name>.parquet``
(``loan_months``, ``tape_lines``, ``market_rates``, ``fncl_prices``,
``scorer_weights``).  Jobs read whole tables; nothing is sampled or capped unless
sampling or a top-k is the job itself.
"""
