"""Asking price evaluation: features, market comparables, price models and deal reports."""
