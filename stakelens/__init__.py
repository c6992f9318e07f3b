"""Concentration analytics for proof-of-stake networks on Spark.

The library turns landed API responses, registry documents and typed history
tables into deduplicated, priced participant panels and measures how
concentrated stake, ownership and rewards are over time (Gini and Nakamoto
coefficients, Lorenz curves, shares).  Every function is a lazy DataFrame
transformation; nothing is collected to the driver.

Layout:

* ``sources``   typed reads of the landed tables, page-chain cutting,
                registry parsing, and sinks.
* ``functions`` Column helpers (unit conversion, epochs, JSON field typing).
* ``operators`` reusable DataFrame operators (latest-per-key, value runs,
                Gini/Nakamoto, interval snapshots, forward fill, profiles).
* ``plans``     the jobs themselves, one function per named output, each
                taking ``(spark, tables_dir, **params)``.
* ``streaming`` Structured Streaming versions of the incremental jobs.
"""

from stakelens.session import get_session

__all__ = ["get_session"]
