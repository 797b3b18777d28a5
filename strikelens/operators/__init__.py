"""DataFrame transformations.

Quotes can be arbitrarily skewed by ticker, so they are never partitioned by ticker alone: they are
aggregated first, or go through the helpers in ``joins`` and ``ordering``. Daily series do use
per-ticker windows, but only after reduction to one row per day, which bounds the partition size.
"""
