"""News entity-mention analytics on Spark.

Reads RSS feed snapshots, extracts the people, organisations and places each
article names, loads them insert-only into article, entity and link tables,
and publishes daily mention counts with rolling 8- and 31-day leaderboards.
Every job is a DataFrame plan; see README.md for the map of modules.
"""

__all__ = ["session"]
