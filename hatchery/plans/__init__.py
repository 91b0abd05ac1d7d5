"""Named jobs over a folder of tables: each takes (spark, base_dir, ...) and
returns a DataFrame.  Jobs that also write take their targets as arguments."""
