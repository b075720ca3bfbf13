"""Whole jobs of ``(spark, base_dir)``: read snapshot tables, compose operators, write results."""
