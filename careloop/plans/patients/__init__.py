"""Jobs that process patients and their attributes."""
