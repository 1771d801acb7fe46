"""Trend analyses that use the saved reports to track service changes across snapshots."""
