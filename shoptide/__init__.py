"""A near-real-time e-commerce data warehouse built on Spark."""
