"""Distributed algorithms shared by several jobs and not built into Spark."""
