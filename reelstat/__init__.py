"""reelstat: profile, clean and analyse messy rated catalogs with Spark.

The library is a set of lazy ``DataFrame -> DataFrame`` and ``Column -> Column``
functions.  ``reelstat.operators`` holds the building blocks (header mapping,
cleaning, profiling, reports, ranking, word counts, keyed state),
``reelstat.sources`` the readers and writers, ``reelstat.plans`` the end-to-end
jobs and ``reelstat.streaming`` the continuously maintained state tables.
"""

__version__ = "0.1.0"
