"""Data sources and storage: the feeds, the warehouse and the session catalog."""
