"""Spark jobs for property-sales cleaning, epidemic reporting and feed recommendation."""
