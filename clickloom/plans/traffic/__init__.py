"""Totals, rankings and trends computed from page-view logs."""
