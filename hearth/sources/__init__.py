"""Readers and writers: broker topics (Kafka or folders in the Kafka column layout) and tables."""
