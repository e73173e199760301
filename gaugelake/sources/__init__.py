"""Data sources: the remote service, the landing zone and exported datasets."""
