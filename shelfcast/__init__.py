"""shelfcast: store x item demand forecasting and delivery planning on Spark.

The library turns raw stock movements into a gap-free daily store x item
panel, forecasts each series' cumulative demand in parallel, converts the
forecasts back into whole daily units, rolls them up to every store's
delivery days and scores past forecasts against what actually sold.

Everything is a ``DataFrame -> DataFrame`` function (``shelfcast.operators``)
or a job that reads a folder of tables and returns a ``DataFrame``
(``shelfcast.plans`` and ``shelfcast.streaming``).
"""

__version__ = "0.1.0"
