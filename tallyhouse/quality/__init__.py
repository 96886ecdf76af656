"""Data quality jobs that audit the inputs and reconcile them with the books."""
