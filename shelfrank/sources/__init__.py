"""Reading and validating input tables, and storing results."""
