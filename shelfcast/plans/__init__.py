"""Jobs of the weekly batch: each reads a folder of input tables and returns a DataFrame.

Every job takes ``(spark, data_dir)`` plus keyword parameters with the
weekly run's defaults (``shelfcast.config.WeeklyRun``). Jobs that the batch
persists write their tables under ``shelfcast.session.output_root``.
"""
