"""Readers and writers: input tables, topics, keyed tables, archives, Kafka and JDBC."""
