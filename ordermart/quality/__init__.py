"""Data quality checks and cleansing applied to feeds before they are loaded into the warehouse."""
