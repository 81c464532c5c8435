"""Predictive models. Each is trained only on data available before a cutoff date."""
