"""Request log analyses. Each takes DataFrames and returns a DataFrame without modifying any table."""
