"""Writers for destinations outside the warehouse: CSV files and relational databases."""
