"""Column expressions: credit rule, time buckets, channel keys, SQL functions."""
