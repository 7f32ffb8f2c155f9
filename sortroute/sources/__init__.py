"""Reading the tables and payloads, and writing versioned outputs."""
