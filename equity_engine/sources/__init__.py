"""I/O for tables, provider API calls, payloads, delimited text exports and forecast requests."""
