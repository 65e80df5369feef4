"""Table operators: cleaning, calendars, statistics, monthly rankings, listings, ingest."""
