"""Writers for dated CSV reports and for Parquet tables that are updated in place."""
