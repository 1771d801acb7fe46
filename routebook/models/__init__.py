"""Prediction, clustering, forecasting and outlier detection models for timetable data."""
