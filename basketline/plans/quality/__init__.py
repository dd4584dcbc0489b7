"""Data quality checks for data that the loads and feeds would silently drop or set to null."""
