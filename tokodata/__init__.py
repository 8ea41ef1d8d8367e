"""Retail order analytics on Spark.

Finance reports, dashboard figures, order documents, bulk intake of checkouts and
payment notifications, and catalogue and account maintenance for a small shop,
written as lazy DataFrame jobs over the shop's tables.
"""

__version__ = "0.1.0"
