"""The three route reports, and the jobs that export, store and maintain them."""
