"""Query functions of (spark, table folder) and whole jobs built from the operators."""
