"""Write operations: importing dumps, merging changes, and publishing tables and reports."""
