"""Structured Streaming jobs over the message topic, sale file arrivals and
storage notifications. Each job keeps its progress in a checkpoint folder, so a
restart neither loses nor repeats input."""
