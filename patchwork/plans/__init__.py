"""Ready-made jobs over a folder of tables: each takes (spark, folder) and returns a
DataFrame. Operators live in `patchwork.operators`; these functions wire the sources,
parameters and output columns."""
