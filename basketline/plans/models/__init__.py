"""Scoring and clustering models. Predictive models train only on data before their cutoff."""
