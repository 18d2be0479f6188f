"""Composed jobs. Every public function here takes ``(spark, tables_dir)``, reads the
stored tables it needs from ``tables_dir`` and returns its result as a DataFrame."""
