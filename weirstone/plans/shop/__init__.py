"""Governed metrics for a clothing retailer: order and event explores with shared definitions and policies."""
