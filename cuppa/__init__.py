"""cuppa: retail and marketing analytics for an online-and-in-store coffee shop, on Spark.

Raw feeds (web-shop orders and products, point-of-sale payments, web-analytics
reports and ad-platform reports) are flattened into typed tables by
:mod:`cuppa.sources`, analysed by the DataFrame-in, DataFrame-out jobs in
:mod:`cuppa.operators`, combined into batch runs by :mod:`cuppa.plans`, and kept
current from streams by :mod:`cuppa.streaming`.
"""

__version__ = "0.1.0"
