"""Query plans: one function per desk query, taking (spark, tables_dir)."""
