"""Readers and writers for Kafka, databases, text files and stored tables."""
