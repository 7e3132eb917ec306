"""Jobs that write to the warehouse. Each is safe to rerun after an interruption at any point."""
