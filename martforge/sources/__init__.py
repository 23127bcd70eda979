"""Raw tables, delivered files and publishing sinks."""
