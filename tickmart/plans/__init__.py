"""Jobs that keep tables up to date: the daily build, incremental loads, merges and maintenance."""
