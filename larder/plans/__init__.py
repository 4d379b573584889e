"""Datasets of each feed and the reports built on them."""
