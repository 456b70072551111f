"""gamepulse: game-audience analytics on Spark.

The package turns raw answers of two JSON APIs (current players of a game and
its store details) into three stored tables -- a game catalogue, a genre bridge
and an hourly player-count fact table -- and computes the reports an audience
dashboard shows from them.

Layout:

* ``schemas``    declared schemas of the landed and stored tables
* ``sources``    table I/O, the watchlist reader and the API fetch job
* ``functions``  column-level decoding, normalisation and calendar helpers
* ``operators``  keyed table operators: dedupe, first-write-wins, rejects
* ``plans``      reports, batch ingest and forecasting
* ``streaming``  Structured Streaming forms of the ingest
"""

__version__ = "0.1.0"
