"""Data quality audits and cleaning: detect feed errors and measure their impact on the reports."""
