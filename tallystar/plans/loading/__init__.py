"""Load landing files into staging tables, and staging tables into the star schema."""
