"""Jobs: whole runs and single reports over a data folder, each a function of (spark, folder)."""
