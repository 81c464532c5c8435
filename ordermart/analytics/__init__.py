"""Analyses of revenue, products, customers and delivery."""
