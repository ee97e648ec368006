"""The jobs: one function per report or plan, each (spark, base_dir) -> DataFrame."""
