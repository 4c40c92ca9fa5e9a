"""Order analytics for multi-store food retail, written as Spark DataFrame jobs.

Subpackages: ``sources`` (feed readers and writers), ``functions`` (column
expressions such as contact masks), ``operators`` (DataFrame-to-DataFrame reports,
checks and maintenance), ``plans`` (multi-step loads) and ``streaming``
(Structured Streaming jobs). :mod:`tillroll.jobs` binds them to feed folders.
"""
