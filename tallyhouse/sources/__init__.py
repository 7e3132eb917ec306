"""Data sources and sinks: table directories, the warehouse and the feed inbox."""
