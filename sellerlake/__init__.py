"""sellerlake: order, stock and SKU-compliance analytics for a cross-border seller, on Spark.

Every job is a DataFrame transformation: tables in, a lazy DataFrame out.  Dates,
ids and thresholds are arguments; nothing reads the clock and nothing collects
data to the driver.  Only the store helpers in ``sellerlake.sources.store`` run
actions, because writing is their job.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
