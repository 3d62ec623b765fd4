"""shelflife: Spark jobs for records of discarded retail food and their date labels.

Land delivered zip and CSV files as a raw table, check and parse the dates,
normalise category text, derive days until expiry, publish a day-partitioned
warehouse table, profile the raw categories and answer which products, food
types and stores waste the most, what it is worth and when items are thrown
out relative to their label date.
"""

__version__ = "0.1.0"
