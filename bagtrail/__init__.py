"""bagtrail: baggage-tracking analytics on Spark.

From bag scan events, flight schedules and bag assignments it computes the latest state of every
bag, windowed KPIs and alerts per flight, journey state per itinerary and the bag, flight,
passenger and fleet queries an operations team asks. The same DataFrame functions serve batch
tables and Structured Streaming jobs.
"""

__version__ = "0.1.0"
