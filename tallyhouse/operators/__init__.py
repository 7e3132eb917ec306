"""Pure DataFrame transformations that never write tables or read the system clock."""
