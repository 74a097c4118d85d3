"""furrow: planter telemetry on Spark.

Row units of seed planters report seven sensors as JSON lines landed in one
directory per feed. furrow decodes those lines, averages each feed per unit
over event-time windows, aligns the seven feeds into one record per unit and
window, and writes the records as text. Every step is a DataFrame function that
works on batch tables and on Structured Streaming input alike.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
