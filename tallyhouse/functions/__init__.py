"""Column expressions built only from native Spark functions, so they benefit from codegen."""
