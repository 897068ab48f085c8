"""Job entry points. Jobs that take ``(spark, data_dir)`` read a :class:`~tallystar.sources.dataset.Dataset`.

Jobs that write tables also take ``out``, the root of a :class:`~tallystar.sources.store.Store`, which
defaults to a new scratch directory.
"""
