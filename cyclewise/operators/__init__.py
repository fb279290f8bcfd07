"""DataFrame to DataFrame transforms: derived tables and reports."""
