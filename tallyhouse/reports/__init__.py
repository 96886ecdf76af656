"""Management reports built from the books."""
