"""Reading and writing log tables, folders and wire messages."""
