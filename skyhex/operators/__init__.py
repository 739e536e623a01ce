"""Relational operators that Spark lacks, designed to handle heavily skewed keys."""
