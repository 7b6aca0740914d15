"""tickframe: market-data analytics as Spark DataFrame operations.

Landed vendor payloads become typed tables; daily and intraday bars are
deduplicated, localised, adjusted, resampled and repaired; quote statistics,
financial statements and technical indicators are computed for every symbol
at once.  Every operator is a lazy ``DataFrame -> DataFrame`` function keyed
by ``symbol`` and ordered by ``ts``.
"""

__version__ = "0.1.0"
