"""Source schemas, the source reader and the warehouse store."""
