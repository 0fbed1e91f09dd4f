"""Data sources and sinks: folders, topics, the warehouse and relational databases."""
