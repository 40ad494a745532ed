"""Whole jobs over a landing folder; each public function takes ``(spark, folder)``."""
