"""Query operators, grouped by domain."""
