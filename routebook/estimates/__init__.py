"""Summary statistics over all stored feeds, using map-side aggregation, and trip sampling."""
