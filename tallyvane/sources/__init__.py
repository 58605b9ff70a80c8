"""Input schemas, shared storage and relational databases."""
