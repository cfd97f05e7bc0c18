"""Jobs: one function per job, taking (spark, tables_folder)."""
