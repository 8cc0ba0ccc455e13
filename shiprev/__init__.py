"""Shipping-priority revenue analysis on Spark: tables, raw feeds and continuous streams."""
