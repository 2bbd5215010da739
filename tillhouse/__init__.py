"""Tillhouse: a retail-order lakehouse built on Spark.

CSV exports are published to a topic, the topic is streamed into bronze, silver and gold layers,
and dashboards, audits, reports and models are served from those layers.
"""

__version__ = "0.2.0"
