-- uses: fill_missing_counts
SELECT *, monday + monday_return AS monday_total, saturday + saturday_return AS saturday_total
FROM fill_missing_counts
