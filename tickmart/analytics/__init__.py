"""Market analytics over stored ticks and analyst data."""
