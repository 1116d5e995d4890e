"""restock: retail demand analytics on Spark.

Cleans raw product, sales, trend and clickstream feeds, gates sales quality,
builds a daily per-product demand fact, forecasts a week of demand with an
MLlib random forest and produces the reports a buyer reads before ordering
stock. Everything is a lazy ``DataFrame`` transformation; I/O sits at the edges
in ``restock.sources`` and orchestration in ``restock.plans``.
"""

__version__ = "0.1.0"
