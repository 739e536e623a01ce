"""Reports and analyses over the curated tables, implemented as DataFrame transformations."""
