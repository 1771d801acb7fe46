"""Reusable DataFrame transformations shared by the reports and analyses."""
