"""stratus: a Spark-native loader for keyed JSON observations into a checked star schema.

The library turns landed weather API responses (one JSON document per fetch) into
a latest-state staging table, an append-only raw history, a time dimension, a city
dimension and a fact table, with data-quality gates and a run audit.  Every step is
a DataFrame transformation that Catalyst plans; the only side effects are explicit
Parquet writes in :mod:`stratus.sources.store` and :mod:`stratus.jobs`.
"""

__version__ = "0.1.0"
