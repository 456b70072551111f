"""Table I/O, the watchlist reader and the API fetch job."""
