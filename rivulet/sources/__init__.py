"""Readers: the project's tables with declared schemas, raw text files with line numbers,
Kafka topics, and a rate-driven sentence source."""
