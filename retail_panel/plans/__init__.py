"""End-to-end jobs.  Each takes a session and the folder holding the input
tables, reads what it needs with declared schemas and returns a DataFrame."""
