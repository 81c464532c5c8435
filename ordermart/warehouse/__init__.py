"""The star schema: dimension and fact tables built from the feeds, and their validation rules."""
