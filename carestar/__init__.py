"""carestar: a Spark-native dimensional warehouse for hospital records.

The library loads raw hospital and laboratory extracts into staging tables,
maintains slowly changing dimensions with surrogate keys, builds transaction,
periodic-snapshot, accumulating-snapshot and bridge facts, checks keys and
references, and answers clinical and operational questions.  Every transform
is a DataFrame function; only ``operators.store`` and ``plans.pipeline`` touch
storage.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
