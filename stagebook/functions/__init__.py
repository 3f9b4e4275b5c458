"""Column expressions for dates, amounts, fares and text, using only built-in Spark functions."""
