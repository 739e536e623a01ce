"""DataFrame transformations that turn raw data into curated tables."""
